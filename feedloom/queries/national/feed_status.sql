-- uses: stored_feed_status catalog_extract
SELECT * FROM stored_feed_status
UNION
SELECT resources_id::VARCHAR, 'not found'
FROM catalog_extract
WHERE resources_id IS NOT NULL AND resources_id::VARCHAR NOT IN (SELECT dataset_id FROM feed_headers)
