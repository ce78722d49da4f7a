-- uses: catalog_extract
WITH ranked AS (
    SELECT *, CASE categorie_geo WHEN 'commune' THEN 0 WHEN 'epci' THEN 1 WHEN 'departement' THEN 2
                                 WHEN 'region' THEN 3 WHEN 'pays' THEN 4 ELSE 99 END AS geo_rank
    FROM catalog_extract
)
SELECT doc_no, resource_pos, resources_id, is_agregat, geo_rank,
       (SELECT a.resources_id FROM ranked a
        WHERE a.is_agregat AND NOT f.is_agregat AND a.geo_rank >= f.geo_rank
          AND list_has_any(a.offer_ids, f.offer_ids)
        ORDER BY a.doc_no, a.resource_pos LIMIT 1) AS agregat_resources_id
FROM ranked f
