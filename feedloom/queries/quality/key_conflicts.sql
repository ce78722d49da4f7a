WITH keyed (dataset_id, table_name, key, content) AS (
    SELECT dataset_id, 'agency', [agency_id], [agency_name, agency_url, agency_lang] FROM agency
    UNION ALL SELECT dataset_id, 'stops', [stop_id],
                     [stop_name, stop_lat, stop_lon, location_type, parent_station, stop_desc] FROM stops
    UNION ALL SELECT dataset_id, 'routes', [route_id],
                     [agency_id, route_short_name, route_long_name, route_type] FROM routes
    UNION ALL SELECT dataset_id, 'trips', [trip_id], [route_id, service_id, direction_id, trip_headsign] FROM trips
    UNION ALL SELECT dataset_id, 'stop_times', [trip_id, stop_sequence],
                     [stop_id, arrival_time, departure_time, pickup_type, drop_off_type] FROM stop_times
    UNION ALL SELECT dataset_id, 'calendar', [service_id],
                     [monday, tuesday, wednesday, thursday, friday, saturday, sunday, start_date, end_date]
              FROM calendar
    UNION ALL SELECT dataset_id, 'calendar_dates', [service_id, date], [exception_type] FROM calendar_dates
), judged AS (
    SELECT *, list_count(key) = len(key) AS whole,
           count(DISTINCT to_json(content)) OVER (PARTITION BY dataset_id, table_name, key) > 1 AS in_conflict
    FROM keyed
)
SELECT dataset_id, table_name, count(*) AS n_rows, count(*) FILTER (NOT whole) AS n_null_keys,
       count(DISTINCT key) FILTER (whole) AS n_keys,
       count(*) FILTER (whole) - count(DISTINCT key || content) FILTER (whole) AS n_repeats,
       count(DISTINCT key) FILTER (whole AND in_conflict) AS n_conflicts
FROM judged
GROUP BY dataset_id, table_name
