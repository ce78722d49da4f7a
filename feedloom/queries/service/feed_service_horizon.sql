-- uses: daily_trip_counts
WITH days AS (
    SELECT *, coalesce(lead(service_date) OVER (PARTITION BY dataset_id ORDER BY service_date) - service_date - 1,
                       0) AS gap
    FROM daily_trip_counts
    WHERE service_date BETWEEN DATE '2026-06-01' AND DATE '2026-08-29'
)
SELECT dataset_id, count(service_date)::INT AS n_days, min(service_date) AS first_day,
       max(service_date) AS last_day, first(service_date ORDER BY n_trips DESC, service_date) AS busiest_day,
       max(n_trips) AS busiest_trips, max(gap)::INT AS longest_gap,
       count(*) FILTER (service_date >= DATE '2026-06-15') = 0 AS expires_soon
FROM (SELECT DISTINCT dataset_id FROM trips) LEFT JOIN days USING (dataset_id)
GROUP BY dataset_id
