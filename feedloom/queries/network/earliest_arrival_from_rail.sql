-- uses: station_walks numbered_hops
WITH RECURSIVE moves AS (
    SELECT node, to_node, from_seconds AS leaves, duration FROM numbered_hops WHERE duration >= 0
    UNION ALL
    SELECT node, to_node, NULL, ceil(metres / 1.2)::INT FROM station_walks
), reached (node, arrival_seconds) USING KEY (node) AS (
    SELECT node, 25200 FROM served_stations WHERE is_rail
    UNION ALL
    SELECT to_node, min(coalesce(leaves, r.arrival_seconds) + duration)
    FROM reached r JOIN moves USING (node) LEFT JOIN recurring.reached known ON known.node = to_node
    WHERE (leaves IS NULL OR leaves >= r.arrival_seconds)
      AND coalesce(leaves, r.arrival_seconds) + duration < coalesce(known.arrival_seconds, 32401)
    GROUP BY to_node
)
SELECT dataset_id, station_id, arrival_seconds FROM served_stations LEFT JOIN reached USING (node)
