WITH feeds AS (
    SELECT dataset_id, list(table_name) AS files,
           flatten(list([table_name || '.' || c FOR c IN column_names])) AS fields
    FROM feed_headers GROUP BY dataset_id
)
SELECT *,
       [t FOR t IN ['stops', 'routes', 'trips', 'stop_times'] IF NOT list_contains(files, t)] AS lacking,
       CASE WHEN len(lacking) > 0 THEN 'missing ' || array_to_string(lacking, ',')
            WHEN NOT list_has_all(fields, ['stops.stop_id', 'routes.route_id', 'trips.trip_id', 'trips.route_id',
                                           'stop_times.trip_id', 'stop_times.stop_id']) THEN 'invalid schema'
       END AS fault
FROM feeds
