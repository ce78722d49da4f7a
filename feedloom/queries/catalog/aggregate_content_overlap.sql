-- uses: aggregate_matches station_routes
WITH contents AS (
    SELECT dataset_id, list(DISTINCT [stop_name_red, route_short_name]) AS items
    FROM station_routes WHERE stop_name_red IS NOT NULL GROUP BY dataset_id
)
SELECT DISTINCT resources_id, agregat_resources_id, coalesce(len(own.items), 0) AS n_pairs,
       coalesce(len(list_intersect(own.items, wider.items)), 0) AS n_found, n_found / nullif(n_pairs, 0) AS share
FROM aggregate_matches
LEFT JOIN contents own ON own.dataset_id = resources_id::VARCHAR
LEFT JOIN contents wider ON wider.dataset_id = agregat_resources_id::VARCHAR
WHERE resources_id IS NOT NULL AND agregat_resources_id IS NOT NULL
