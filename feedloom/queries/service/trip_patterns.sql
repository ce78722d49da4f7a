-- uses: day_timetable
WITH runs AS (
    SELECT dataset_id, route_id, trip_id, list(station_id ORDER BY position) AS stations
    FROM day_timetable GROUP BY dataset_id, route_id, trip_id
)
SELECT dataset_id, route_id,
       row_number() OVER (PARTITION BY dataset_id, route_id ORDER BY count(*) DESC, min(trip_id))::INT
           AS pattern_no,
       stations, count(*) AS n_trips, count(*) / sum(count(*)) OVER (PARTITION BY dataset_id, route_id) AS share,
       min(trip_id) AS first_trip_id
FROM runs
GROUP BY dataset_id, route_id, stations
