-- uses: station_routes
WITH placed AS (
    SELECT * REPLACE (
        CASE upper(agency_lang) WHEN 'FR-FR' THEN 'FR' WHEN '' THEN NULL ELSE upper(agency_lang) END
            AS agency_lang,
        if(route_type = 'non renseigné'
           AND 1000 * count(*) FILTER (route_type = 'non renseigné') OVER () < count(*) OVER (),
           'autres', route_type) AS route_type),
        {'lack': -freq_ppm_max, 'dataset_id': dataset_id, 'stop_id': stop_id, 'route_id': route_id} AS me
    FROM station_routes WHERE latitude IS NOT NULL
), step_1 AS (
    SELECT *, 'same place' AS step,
           min(me) OVER (PARTITION BY stop_name_red, route_short_name, route_type, latitude, longitude) AS winner
    FROM placed
), step_2 AS (
    SELECT * REPLACE ('same ids' AS step,
                      min(me) OVER (PARTITION BY stop_id, stop_name_red, route_id, agency_id) AS winner)
    FROM step_1 WHERE me = winner
), step_3 AS (
    SELECT * REPLACE ('same cell' AS step,
                      min(me) OVER (PARTITION BY stop_name_red, route_short_name, route_type,
                                    round_even(latitude * 1000, 0), round_even(longitude * 1000, 0)) AS winner)
    FROM step_2 WHERE me = winner
)
FROM step_1 UNION ALL FROM step_2 UNION ALL FROM step_3
