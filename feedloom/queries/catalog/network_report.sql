-- uses: aggregate_matches observed_periods
SELECT datagouv_id AS dataset_id, c.resources_id AS resource_transport_id,
       resources_datagouv_id AS resource_datagouv_id, title AS dataset_title, resources_title AS resource_title,
       page_url, resources_url AS resource_url, resources_original_url AS resource_original_url,
       resources_page_url AS resource_page_url, publisher_name,
       resources_community_resource_publisher AS resource_community_resource_publisher,
       resources_features AS resource_features, resources_modes AS resource_modes, stops_count, categorie_geo,
       covered_area, is_scolaire, is_saisonnier, c.is_agregat, offer_ids, offer_names, legal_owners, created_at,
       updated, resources_extract_date AS resource_extract_date, agency_name,
       strftime(first_day, '%d/%m/%Y') AS start_date, strftime(last_day, '%d/%m/%Y') AS end_date,
       agregat_resources_id, NOT hors_periode AS service_dates_valid
FROM catalog_extract c
JOIN aggregate_matches USING (doc_no, resource_pos)
LEFT JOIN observed_periods o ON o.resources_id = c.resources_id AND stands_for_resource
