-- uses: national_stops first_listings
SELECT CASE WHEN geo_level IS NULL THEN if(route_type IS NULL, 'total', 'mode')
            ELSE if(route_type IS NULL, 'level', 'both') END AS scope,
       geo_level, route_type, count(*) AS n_rows, count(DISTINCT [dataset_id, stop_id]) AS n_stations,
       count(DISTINCT [dataset_id, route_id]) AS n_routes, sum(freq_ppm_max)::BIGINT AS peak_calls,
       avg((freq_ppm_max = 0)::INT) AS share_without_peak
FROM (SELECT n.*, coalesce(categorie_geo, 'unknown') AS geo_level
      FROM national_stops n LEFT JOIN first_listings ON resources_id::VARCHAR = dataset_id)
GROUP BY CUBE (geo_level, route_type)
