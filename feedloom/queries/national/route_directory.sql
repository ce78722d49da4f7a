WITH named AS (
    SELECT r.*,
           if(list_contains(h.column_names, 'route_long_name') IS FALSE, route_short_name, route_long_name)
               AS long_name,
           try_cast(nullif(regexp_extract(route_type, '^\s*(0|[1-9]\d{0,3})\s*$', 1), '') AS INT) AS code
    FROM routes r
    LEFT JOIN feed_headers h ON h.dataset_id = r.dataset_id AND h.table_name = 'routes'
    WHERE route_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY r.dataset_id, route_id)
)
SELECT dataset_id, route_id,
       coalesce(nullif(route_short_name, ''), long_name) AS route_short_name,
       long_name AS route_long_name,
       CASE WHEN code IN (3, 11, 800) OR code BETWEEN 200 AND 209 OR code BETWEEN 700 AND 716 THEN 'bus'
            WHEN code IN (0, 5) OR code BETWEEN 900 AND 906 THEN 'tramway'
            WHEN code = 1 OR code BETWEEN 400 AND 405 THEN 'métro'
            WHEN code = 2 OR code BETWEEN 100 AND 117 THEN 'train'
            WHEN code IN (4, 6, 7, 12, 1000, 1100, 1200, 1400) OR code BETWEEN 1300 AND 1307
                 OR code BETWEEN 1500 AND 1507 OR code BETWEEN 1700 AND 1702 THEN 'autres'
            ELSE 'non renseigné' END AS mode
FROM named
