-- uses: aggregate_regions url_answers
SELECT replace(lower(dataset_title), ' ', '_') || '.zip' AS file_name, count(*) AS n_resources,
       count(*) FILTER (url IS NULL) AS n_failed,
       last(resource_id ORDER BY doc_no, resource_pos) FILTER (url IS NOT NULL) AS resource_id,
       last(n_bytes ORDER BY doc_no, resource_pos) FILTER (url IS NOT NULL) AS n_bytes
FROM narrow_catalog_export
SEMI JOIN aggregate_regions USING (doc_no, resource_pos)
LEFT JOIN url_answers ON url = resource_url
GROUP BY file_name
