-- uses: service_dates
SELECT dataset_id, service_date, count(DISTINCT trip_id) AS n_trips, count(DISTINCT route_id) AS n_routes,
       count(DISTINCT service_id) AS n_services
FROM trips JOIN service_dates USING (dataset_id, service_id)
WHERE trip_id IS NOT NULL
GROUP BY dataset_id, service_date
