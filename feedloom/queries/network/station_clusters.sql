-- uses: named_walks
WITH RECURSIVE labels (node, label) USING KEY (node) AS (
    SELECT node, node FROM served_stations WHERE located
    UNION ALL
    SELECT to_node, min(l.label)
    FROM labels l JOIN named_walks w USING (node) JOIN recurring.labels known ON known.node = to_node
    WHERE name_a = name_b AND name_a != '' AND l.label < known.label
    GROUP BY to_node
)
SELECT s.dataset_id, s.station_id, c.dataset_id AS cluster_dataset_id, c.station_id AS cluster_station_id,
       count(*) OVER members AS n_stations, count(DISTINCT s.dataset_id) OVER members AS n_feeds,
       avg(s.latitude) OVER members AS latitude, avg(s.longitude) OVER members AS longitude
FROM labels JOIN served_stations s USING (node) JOIN served_stations c ON c.node = label
WINDOW members AS (PARTITION BY label)
