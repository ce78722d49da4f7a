-- uses: catalog_extract
WITH published AS (
    SELECT coalesce(flatten(list(offer_ids)), []) AS offers FROM catalog_extract WHERE NOT is_agregat
)
SELECT doc_no, resource_pos, resources_id,
       list_sort([o FOR o IN list_distinct(offer_ids) IF list_contains(offers, o)]) AS shared_offers,
       list_sort([o FOR o IN list_distinct(offer_ids) IF NOT list_contains(offers, o)]) AS sole_offers,
       (SELECT count(DISTINCT m.resources_id) FROM catalog_extract m
        WHERE NOT m.is_agregat AND list_has_any(m.offer_ids, a.offer_ids)) AS n_members
FROM (SELECT *, (FROM published) AS offers FROM catalog_extract WHERE is_agregat) a
