-- uses: day_calls route_directory
SELECT dataset_id, c.station_id, station_name, latitude, longitude, located, bool_or(mode = 'train') AS is_rail,
       row_number() OVER (ORDER BY dataset_id, c.station_id) AS node
FROM day_calls c
JOIN route_directory USING (dataset_id, route_id)
JOIN stop_stations USING (dataset_id, stop_id)
GROUP BY dataset_id, c.station_id, station_name, latitude, longitude, located
