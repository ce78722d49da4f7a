-- uses: network_report
SELECT * REPLACE (
    array_to_string([x FOR x IN resource_features IF x IS NOT NULL], ',') AS resource_features,
    array_to_string([x FOR x IN resource_modes IF x IS NOT NULL], ',') AS resource_modes,
    array_to_string(offer_ids, ',') AS offer_ids,
    array_to_string(offer_names, ',') AS offer_names,
    array_to_string([to_json(x)::VARCHAR FOR x IN covered_area IF x IS NOT NULL], ',') AS covered_area,
    array_to_string([to_json(x)::VARCHAR FOR x IN legal_owners IF x IS NOT NULL], ',') AS legal_owners)
FROM network_report
