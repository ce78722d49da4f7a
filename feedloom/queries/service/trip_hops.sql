-- uses: day_timetable
WITH calls AS (
    SELECT t.*, latitude, longitude, located FROM day_timetable t JOIN stop_stations USING (dataset_id, stop_id)
)
SELECT a.dataset_id, a.route_id, a.trip_id, a.position, a.station_id AS from_station, b.station_id AS to_station,
       a.seconds AS from_seconds, b.seconds AS to_seconds, b.seconds - a.seconds AS duration,
       CASE WHEN a.located AND b.located THEN 2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) END AS metres
FROM calls a
JOIN calls b ON b.dataset_id = a.dataset_id AND b.route_id = a.route_id AND b.trip_id = a.trip_id
            AND b.position = a.position + 1
