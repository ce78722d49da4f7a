WITH uses (dataset_id, reference, target, value) AS (
    SELECT dataset_id, 'stop_times.trip_id', 'trip', trip_id FROM stop_times
    UNION ALL SELECT dataset_id, 'stop_times.stop_id', 'stop', stop_id FROM stop_times
    UNION ALL SELECT dataset_id, 'stops.parent_station', 'stop', parent_station FROM stops
    UNION ALL SELECT dataset_id, 'trips.route_id', 'route', route_id FROM trips
    UNION ALL SELECT dataset_id, 'trips.service_id', 'service', service_id FROM trips
    UNION ALL SELECT dataset_id, 'routes.agency_id', 'agency', agency_id FROM routes
), ids (dataset_id, target, value) AS (
    SELECT dataset_id, 'trip', trip_id FROM trips
    UNION SELECT dataset_id, 'stop', stop_id FROM stops
    UNION SELECT dataset_id, 'route', route_id FROM routes
    UNION SELECT dataset_id, 'service', service_id FROM calendar
    UNION SELECT dataset_id, 'service', service_id FROM calendar_dates
    UNION SELECT dataset_id, 'agency', agency_id FROM agency
), checked AS (
    SELECT dataset_id, reference, if(ids.value IS NULL, uses.value, NULL) AS orphan
    FROM uses LEFT JOIN ids USING (dataset_id, target, value)
    WHERE uses.value != ''
)
SELECT dataset_id, reference, count(*) AS n_checked, count(orphan) AS n_orphans,
       count(DISTINCT orphan) AS n_values, min(orphan) AS first_value
FROM checked
GROUP BY dataset_id, reference
HAVING n_orphans > 0
