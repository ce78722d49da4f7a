WITH without_ids AS (
    SELECT dataset_id, table_name FROM feed_headers WHERE NOT list_contains(column_names, 'agency_id')
), agencies AS (
    SELECT dataset_id, row_no, agency_name, agency_lang,
           if(dataset_id IN (SELECT dataset_id FROM without_ids WHERE table_name = 'agency'),
              '', dataset_id || '_' || agency_id) AS agency_id
    FROM agency
    UNION ALL
    SELECT DISTINCT dataset_id, 0, NULL, NULL, '' FROM routes ANTI JOIN agency USING (dataset_id)
), assigned AS (
    SELECT dataset_id, route_id,
           if(dataset_id IN (SELECT dataset_id FROM without_ids WHERE table_name = 'routes'),
              (SELECT a.agency_id FROM agencies a WHERE a.dataset_id = r.dataset_id ORDER BY a.row_no LIMIT 1),
              dataset_id || '_' || agency_id) AS agency_id
    FROM routes r
    WHERE route_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY dataset_id, route_id)
)
SELECT dataset_id, route_id, agency_id, agency_name, agency_lang
FROM assigned
LEFT JOIN (FROM agencies QUALIFY row_no = min(row_no) OVER (PARTITION BY dataset_id, agency_id))
    USING (dataset_id, agency_id)
