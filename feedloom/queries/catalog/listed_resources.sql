WITH documents AS (
    SELECT doc_no, date_extraction, if(json_valid(body), body, 'null')::JSON AS doc FROM catalog_docs
), listed AS (
    SELECT *, unnest(doc -> '$.resources[*]') AS resource,
           (generate_subscripts(doc -> '$.resources[*]', 1) - 1)::INT AS resource_pos
    FROM documents
)
SELECT *, upper(trim(resource ->> 'format')) = 'GTFS' AS is_gtfs,
       NOT json_exists(resource, '$.is_available') OR coalesce((resource ->> 'is_available') = 'true', false)
           AS available
FROM listed
