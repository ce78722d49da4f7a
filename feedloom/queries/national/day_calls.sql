-- uses: active_services distinct_calls
SELECT dataset_id, route_id, c.* EXCLUDE (dataset_id)
FROM distinct_calls c
JOIN (SELECT DISTINCT dataset_id, trip_id, route_id
      FROM trips
      SEMI JOIN active_services USING (dataset_id, service_id)
      SEMI JOIN routes USING (dataset_id, route_id)) USING (dataset_id, trip_id)
