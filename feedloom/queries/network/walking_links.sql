-- uses: station_walks
SELECT a.dataset_id AS dataset_id_a, a.station_id AS station_id_a, b.dataset_id AS dataset_id_b,
       b.station_id AS station_id_b, metres
FROM station_walks w
JOIN served_stations a ON a.node = w.node
JOIN served_stations b ON b.node = w.to_node
WHERE w.to_node - w.node > 0
