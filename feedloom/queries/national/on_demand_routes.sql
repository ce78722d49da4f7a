-- uses: day_calls
SELECT dataset_id, route_id, count(*) AS n_calls, count(*) FILTER (drop_off_type = '2') AS n_on_demand,
       bool_and(drop_off_type = '2') AS ligne_ad,
       bool_or(drop_off_type = '2') AND NOT bool_and(drop_off_type = '2') AS ligne_ad_partiel
FROM day_calls
GROUP BY dataset_id, route_id
