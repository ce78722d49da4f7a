-- uses: first_stops
SELECT s.dataset_id, s.stop_id, coalesce(nullif(s.parent_station, ''), s.stop_id) AS station_id,
       p.stop_name AS station_name, p.latitude, p.longitude, coalesce(p.located, false) AS located
FROM first_stops s
LEFT JOIN first_stops p
       ON p.dataset_id = s.dataset_id AND p.stop_id = coalesce(nullif(s.parent_station, ''), s.stop_id)
