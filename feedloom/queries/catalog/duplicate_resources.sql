-- uses: catalog_extract
SELECT resources_datagouv_id, count(*) AS n_rows, count(DISTINCT resources_id) AS n_resources,
       min(resources_id) AS min_resources_id, max(resources_id) AS max_resources_id
FROM catalog_extract
GROUP BY resources_datagouv_id
HAVING count(*) > 1
