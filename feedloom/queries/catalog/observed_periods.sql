-- uses: network_summary
SELECT *,
       CASE WHEN regexp_full_match(date_min_observed, '\d{8}')
            THEN try_strptime(date_min_observed, '%Y%m%d')::DATE END AS first_day,
       CASE WHEN regexp_full_match(date_max_observed, '\d{8}')
            THEN try_strptime(date_max_observed, '%Y%m%d')::DATE END AS last_day,
       dataset_id = min(dataset_id) OVER (PARTITION BY resources_id) AS stands_for_resource
FROM network_summary
