-- uses: listed_resources
SELECT doc_no, resource_pos, doc ->> 'id' AS dataset_id, doc ->> 'title' AS dataset_title,
       doc ->> 'type' AS dataset_type, doc ->> '$.publisher.name' AS publisher,
       to_json([json_merge_patch('{}', to_json(area)) FOR area IN
                from_json(doc -> 'covered_area', '[{"type": "VARCHAR", "nom": "VARCHAR", "insee": "VARCHAR"}]')
               ])::VARCHAR AS covered_area,
       doc ->> 'updated' AS dataset_updated, (resource ->> 'id')::BIGINT AS resource_id,
       resource ->> 'title' AS resource_title, resource ->> 'url' AS resource_url,
       resource ->> 'updated' AS resource_updated
FROM listed_resources
WHERE date_extraction = DATE '2026-06-01' AND upper(resource ->> 'format') = 'GTFS'
