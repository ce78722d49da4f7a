-- uses: listed_resources
SELECT doc_no, resource_pos, doc ->> 'id' AS id, doc ->> 'datagouv_id' AS datagouv_id, doc ->> 'title' AS title,
       doc ->> 'slug' AS slug, doc ->> 'page_url' AS page_url, doc ->> '$.publisher.name' AS publisher_name,
       (resource ->> 'id')::BIGINT AS resources_id,
       resource ->> 'datagouv_id' AS resources_datagouv_id,
       resource ->> 'title' AS resources_title,
       resource ->> 'type' AS resources_type,
       resource ->> 'updated' AS resources_updated,
       resource ->> 'url' AS resources_url,
       resource ->> 'original_url' AS resources_original_url,
       resource ->> 'page_url' AS resources_page_url,
       resource ->> 'community_resource_publisher' AS resources_community_resource_publisher,
       from_json(resource -> 'features', '["VARCHAR"]') AS resources_features,
       from_json(resource -> 'modes', '["VARCHAR"]') AS resources_modes,
       resource ->> '$.metadata.start_date' AS start_date,
       resource ->> '$.metadata.end_date' AS end_date,
       (resource ->> '$.metadata.stops_count')::BIGINT AS stops_count,
       doc ->> '$.covered_area[0].type' AS categorie_geo,
       coalesce(from_json(doc -> 'covered_area', '[{"type": "VARCHAR", "nom": "VARCHAR", "insee": "VARCHAR"}]'),
                []) AS covered_area,
       list_contains(doc ->> '$.sub_types[*]', 'school') AS is_scolaire,
       list_contains(doc ->> '$.sub_types[*]', 'seasonal') AS is_saisonnier,
       list_contains(doc ->> '$.tags[*]', 'agrégat_region') AS is_agregat,
       [o::BIGINT FOR o IN doc ->> '$.offers[*].identifiant_offre' IF o IS NOT NULL] AS offer_ids,
       [trim(o) FOR o IN doc ->> '$.offers[*].nom_commercial' IF o != ''] AS offer_names,
       from_json(doc -> 'legal_owners', '[{"type": "VARCHAR", "siren": "VARCHAR", "name": "VARCHAR"}]')
           AS legal_owners,
       doc ->> 'created_at' AS created_at, doc ->> 'updated' AS updated, '2026-06-01' AS resources_extract_date
FROM listed_resources
WHERE date_extraction = DATE '2026-06-01' AND is_gtfs AND available
