-- uses: on_demand_routes route_directory route_agencies
WITH lines AS (
    SELECT dataset_id, route_id, route_short_name, agency_id, mode || if(ligne_ad, ' TAD', '') AS route_type,
           CASE route_type WHEN 'train' THEN 1 WHEN 'métro' THEN 2 WHEN 'tramway' THEN 3
                           WHEN 'bus' THEN 4 WHEN 'bus TAD' THEN 4 ELSE 999 END AS priority
    FROM on_demand_routes
    JOIN route_directory USING (dataset_id, route_id)
    JOIN route_agencies USING (dataset_id, route_id)
    WHERE route_short_name IS NOT NULL
)
SELECT *,
       dense_rank() OVER (PARTITION BY dataset_id, route_short_name ORDER BY priority)::INT AS rank_in_feed,
       dense_rank() OVER (PARTITION BY dataset_id, route_short_name, agency_id ORDER BY priority)::INT
           AS rank_in_agency
FROM lines
