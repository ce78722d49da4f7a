-- uses: catalog_extract
SELECT * FROM catalog_extract
WHERE resources_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resources_id ORDER BY doc_no, resource_pos) = 1
