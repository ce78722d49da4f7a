-- uses: trip_hops route_directory
SELECT dataset_id, route_id, mode, count(DISTINCT trip_id) AS n_trips, count(*) AS n_hops,
       count(*) FILTER (usable) AS n_usable, coalesce(sum(metres) FILTER (usable), 0) / 1000 AS vehicle_km,
       coalesce(sum(duration) FILTER (usable), 0) / 3600 AS vehicle_hours,
       vehicle_km / nullif(vehicle_hours, 0) AS speed_kmh
FROM (SELECT *, metres <= 200000 AND duration >= 0 AS usable FROM trip_hops)
JOIN route_directory USING (dataset_id, route_id)
GROUP BY dataset_id, route_id, mode
