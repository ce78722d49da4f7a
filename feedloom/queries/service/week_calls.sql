-- uses: service_dates distinct_calls
SELECT *
FROM distinct_calls
JOIN (SELECT DISTINCT dataset_id, trip_id, route_id, service_date
      FROM trips
      JOIN service_dates USING (dataset_id, service_id)
      SEMI JOIN routes USING (dataset_id, route_id)
      WHERE service_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-07') USING (dataset_id, trip_id)
