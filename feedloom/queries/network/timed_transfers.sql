-- uses: station_walks numbered_hops
WITH arrivals AS (
    SELECT t.*, node
    FROM day_timetable t
    JOIN route_directory USING (dataset_id, route_id)
    JOIN served_stations USING (dataset_id, station_id)
    WHERE mode = 'train' AND position > 1 AND seconds IS NOT NULL
), departures AS (
    SELECT w.to_node AS near_node, from_seconds
    FROM numbered_hops JOIN route_directory USING (dataset_id, route_id) JOIN station_walks w USING (node)
    WHERE mode = 'bus'
)
SELECT dataset_id, route_id, trip_id, position, station_id, seconds, count(from_seconds) AS n_connections,
       min(from_seconds - seconds) AS wait_seconds
FROM arrivals LEFT JOIN departures ON near_node = node AND from_seconds - seconds BETWEEN 180 AND 1800
GROUP BY dataset_id, route_id, trip_id, position, station_id, seconds
