-- uses: trip_hops
SELECT dataset_id, route_id, trip_id, count(*) AS n_hops, count(*) - count(duration) AS n_untimed,
       count(*) FILTER (duration < 0) AS n_backwards, count(*) FILTER (kmh > 350) AS n_too_fast,
       min(position) FILTER (duration < 0 OR kmh > 350) AS first_position, max(kmh) AS max_kmh
FROM (SELECT *, CASE WHEN duration >= 0 THEN 3.6 * metres / greatest(duration, 60) END AS kmh FROM trip_hops)
GROUP BY dataset_id, route_id, trip_id
HAVING n_backwards + n_too_fast > 0
