-- uses: day_timetable
WITH timed AS (FROM day_timetable WHERE seconds IS NOT NULL)
SELECT c.dataset_id, c.route_id, c.trip_id, c.position, c.station_id,
       CASE WHEN b.seconds >= a.seconds THEN (a.seconds
           + (b.seconds - a.seconds)::BIGINT * (c.position - a.position) // (b.position - a.position))::INT
       END AS estimated_seconds,
       coalesce(estimated_seconds BETWEEN 25200 AND 32399, false) AS in_peak
FROM (FROM day_timetable WHERE seconds IS NULL) c
ASOF LEFT JOIN timed a ON a.dataset_id = c.dataset_id AND a.route_id = c.route_id AND a.trip_id = c.trip_id
                      AND a.position < c.position
ASOF LEFT JOIN timed b ON b.dataset_id = c.dataset_id AND b.route_id = c.route_id AND b.trip_id = c.trip_id
                      AND b.position > c.position
