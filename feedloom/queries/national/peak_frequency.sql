-- uses: day_calls
SELECT dataset_id, station_id, route_id, sum(n)::BIGINT AS n_calls, max(n_peak) AS freq_ppm_max
FROM (SELECT dataset_id, station_id, route_id, count(*) AS n,
             count(*) FILTER (regular AND hour IN (7, 8)) AS n_peak
      FROM day_calls
      GROUP BY dataset_id, station_id, route_id, stop_id, stop_sequence)
GROUP BY ALL
