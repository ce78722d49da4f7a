-- uses: day_timetable
SELECT a.dataset_id, a.station_id, count(DISTINCT b.station_id) AS n_destinations,
       count(DISTINCT b.station_id) FILTER (b.seconds - a.seconds BETWEEN 0 AND 1800) AS n_within_30_min
FROM day_timetable a
LEFT JOIN day_timetable b ON b.dataset_id = a.dataset_id AND b.route_id = a.route_id AND b.trip_id = a.trip_id
                         AND b.position > a.position AND b.station_id != a.station_id
GROUP BY a.dataset_id, a.station_id
