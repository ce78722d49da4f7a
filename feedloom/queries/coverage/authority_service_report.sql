-- uses: catalog_extract feed_status station_routes
WITH owned AS (
    SELECT DISTINCT owner.siren AS siren, resources_id::VARCHAR AS dataset_id, is_agregat
    FROM (SELECT resources_id, is_agregat, unnest(legal_owners) AS owner FROM catalog_extract)
    WHERE owner.type = 'aom' AND resources_id IS NOT NULL
), feeds AS (
    SELECT siren, count(*) FILTER (NOT is_agregat) AS n_feeds, count(*) FILTER (is_agregat) AS n_aggregates,
           count(*) FILTER (NOT is_agregat AND result = 'success') AS n_working
    FROM owned LEFT JOIN feed_status USING (dataset_id) GROUP BY siren
), kept AS (
    FROM owned JOIN station_routes USING (dataset_id)
    WHERE NOT is_agregat AND latitude IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY siren, stop_name_red, route_short_name, route_type,
                     round_even(latitude * 1000, 0), round_even(longitude * 1000, 0)
        ORDER BY freq_ppm_max DESC, dataset_id, stop_id, route_id) = 1
), supply AS (
    SELECT siren, count(DISTINCT (dataset_id, stop_id)) AS n_stations,
           count(DISTINCT (dataset_id, route_id)) AS n_routes, sum(freq_ppm_max)::BIGINT AS peak_calls
    FROM kept GROUP BY siren
)
SELECT siren, aom_name,
       CASE WHEN supply.n_stations > 0 THEN 'served' WHEN feeds.n_aggregates > 0 THEN 'in aggregate'
            WHEN feeds.n_feeds > 0 THEN 'unusable' ELSE 'unpublished' END AS status,
       coalesce(feeds.n_feeds, 0) AS n_feeds, coalesce(feeds.n_working, 0) AS n_working,
       coalesce(feeds.n_aggregates, 0) AS n_aggregates, coalesce(supply.n_stations, 0) AS n_stations,
       coalesce(supply.n_routes, 0) AS n_routes, coalesce(supply.peak_calls, 0) AS peak_calls
FROM (SELECT siren, min(aom_name) AS aom_name FROM authorities WHERE siren IS NOT NULL GROUP BY siren)
LEFT JOIN feeds USING (siren)
LEFT JOIN supply USING (siren)
