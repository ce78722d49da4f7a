-- uses: week_calls
SELECT dataset_id, station_id, hour % 24 AS clock_hour, count(*) AS n_calls,
       count(*) FILTER (service_date = DATE '2026-05-31') AS n_from_previous_day,
       count(DISTINCT route_id) AS n_routes
FROM week_calls
WHERE regular AND (service_date = DATE '2026-06-01' AND hour BETWEEN 0 AND 23
                   OR service_date = DATE '2026-05-31' AND hour BETWEEN 24 AND 47)
GROUP BY dataset_id, station_id, clock_hour
