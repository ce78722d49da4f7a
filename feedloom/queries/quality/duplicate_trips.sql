-- uses: day_timetable stop_name_dictionary
WITH runs AS (
    SELECT dataset_id, route_id, trip_id,
           to_json(list({'name': stop_name_red, 'seconds': seconds} ORDER BY position))::VARCHAR AS signature
    FROM day_timetable
    JOIN stop_stations USING (dataset_id, stop_id)
    LEFT JOIN stop_name_dictionary ON stop_name = station_name
    GROUP BY dataset_id, route_id, trip_id
    HAVING count(*) FILTER (stop_name_red IS NOT NULL AND seconds IS NOT NULL) >= 3
)
SELECT dataset_id, route_id, trip_id, count(*) OVER copies AS n_copies,
       count(DISTINCT dataset_id) OVER copies AS n_feeds, first_value(dataset_id) OVER copies AS kept_dataset_id,
       first_value(route_id) OVER copies AS kept_route_id, first_value(trip_id) OVER copies AS kept_trip_id
FROM runs
WINDOW copies AS (PARTITION BY signature ORDER BY dataset_id, route_id, trip_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY n_feeds > 1
