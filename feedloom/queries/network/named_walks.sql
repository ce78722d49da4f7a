-- uses: station_walks stop_name_dictionary
WITH named AS (FROM served_stations JOIN stop_name_dictionary ON stop_name = station_name)
SELECT a.dataset_id AS dataset_id_a, a.station_id AS station_id_a, b.dataset_id AS dataset_id_b,
       b.station_id AS station_id_b, a.stop_name_red AS name_a, b.stop_name_red AS name_b, w.*
FROM station_walks w
JOIN named a ON a.node = w.node
JOIN named b ON b.node = w.to_node
WHERE metres <= 150
