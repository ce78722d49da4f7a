-- uses: trip_hops
SELECT *, lead(from_seconds) OVER (PARTITION BY dataset_id, route_id, from_station, to_station
                                   ORDER BY from_seconds) - from_seconds AS gap
FROM (SELECT DISTINCT dataset_id, route_id, from_station, to_station, from_seconds
      FROM trip_hops WHERE from_seconds IS NOT NULL)
