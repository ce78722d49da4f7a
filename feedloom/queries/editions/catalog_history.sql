-- uses: listed_resources
WITH snapshots AS (
    SELECT date_extraction, row_number() OVER by_date AS number, lead(date_extraction) OVER by_date AS next_date
    FROM (SELECT DISTINCT date_extraction FROM catalog_docs)
    WINDOW by_date AS (ORDER BY date_extraction)
), seen AS (
    SELECT date_extraction, (resource ->> 'id')::BIGINT AS resources_id, doc ->> 'title' AS title,
           resource ->> 'url' AS resources_url, resource ->> 'updated' AS resources_updated
    FROM listed_resources
    WHERE is_gtfs AND available AND resources_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date_extraction, resources_id ORDER BY doc_no, resource_pos) = 1
), islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY resources_id, title, resources_url, resources_updated
                                          ORDER BY number) AS island
    FROM seen JOIN snapshots USING (date_extraction)
), versions AS (
    SELECT resources_id, title, resources_url, resources_updated, island, min(date_extraction) AS valid_from,
           last(next_date ORDER BY number) AS valid_to
    FROM islands GROUP BY ALL
)
SELECT resources_id, valid_from, valid_to,
       CASE WHEN row_number() OVER by_date = 1 THEN 'new'
            WHEN lag(valid_to) OVER by_date = valid_from THEN 'changed' ELSE 'returned' END AS change,
       title, resources_url, resources_updated
FROM versions
WINDOW by_date AS (PARTITION BY resources_id ORDER BY valid_from)
