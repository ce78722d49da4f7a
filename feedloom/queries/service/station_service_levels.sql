-- uses: day_timetable route_directory
SELECT dataset_id, station_id, count(*) AS n_calls,
       count(*) FILTER (seconds BETWEEN 25200 AND 32399) AS n_peak_calls, count(DISTINCT route_id) AS n_routes,
       arg_min(mode, list_position(['train', 'métro', 'tramway', 'bus', 'autres', 'non renseigné'], mode))
           AS best_mode,
       min(seconds) AS first_seconds, max(seconds) AS last_seconds,
       count(DISTINCT seconds // 3600)::INT AS n_hours,
       rank() OVER (PARTITION BY dataset_id ORDER BY count(*) DESC)::INT AS rank_in_feed
FROM day_timetable JOIN route_directory USING (dataset_id, route_id)
GROUP BY dataset_id, station_id
