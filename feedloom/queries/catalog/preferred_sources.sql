-- uses: first_listings aggregate_matches network_summary
WITH in_date AS (
    SELECT resources_id FROM network_summary WHERE NOT hors_periode
), chosen AS (
    SELECT resources_id, agregat_resources_id,
           CASE WHEN agregat_resources_id IN (FROM in_date) THEN 'aggregate'
                WHEN resources_id IN (FROM in_date) THEN 'own' ELSE 'none' END AS choice
    FROM aggregate_matches SEMI JOIN first_listings USING (doc_no, resource_pos)
)
SELECT *, CASE choice WHEN 'aggregate' THEN agregat_resources_id WHEN 'own' THEN resources_id END
              AS source_resources_id
FROM chosen
