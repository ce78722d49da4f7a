-- uses: header_checks active_services peak_frequency
SELECT dataset_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN dataset_id NOT IN (SELECT dataset_id FROM stops WHERE stop_id IS NOT NULL) THEN 'no stops'
            WHEN list_contains(files, 'calendar') AND NOT list_has_all(
                     fields, ['calendar.service_id', 'calendar.start_date', 'calendar.end_date'])
              OR list_contains(files, 'calendar_dates') AND NOT list_has_all(
                     fields, ['calendar_dates.service_id', 'calendar_dates.date', 'calendar_dates.exception_type'])
                THEN 'processing error'
            WHEN dataset_id NOT IN (SELECT dataset_id FROM active_services) THEN 'no services'
            WHEN NOT list_has_all(fields, ['trips.service_id', 'stops.stop_name', 'stops.stop_lat',
                                           'stops.stop_lon', 'routes.route_type'])
              OR NOT list_has_any(fields, ['routes.route_short_name', 'routes.route_long_name'])
              OR NOT list_contains(fields, 'stop_times.stop_sequence')
                 AND dataset_id IN (SELECT dataset_id FROM peak_frequency WHERE freq_ppm_max > 0)
                THEN 'processing error'
            ELSE 'success' END AS result
FROM header_checks
