-- uses: week_calls
SELECT dataset_id, station_id, route_id,
       max(n_peak) FILTER (day = 1) AS freq_mon, max(n_peak) FILTER (day = 2) AS freq_tue,
       max(n_peak) FILTER (day = 3) AS freq_wed, max(n_peak) FILTER (day = 4) AS freq_thu,
       max(n_peak) FILTER (day = 5) AS freq_fri, max(n_peak) FILTER (day = 6) AS freq_sat,
       max(n_peak) FILTER (day = 7) AS freq_sun, count(DISTINCT day)::INT AS n_days
FROM (SELECT dataset_id, station_id, route_id, stop_id, stop_sequence, isodow(service_date) AS day,
             count(*) FILTER (regular AND hour IN (7, 8)) AS n_peak
      FROM week_calls WHERE service_date >= DATE '2026-06-01' GROUP BY ALL)
GROUP BY dataset_id, station_id, route_id
