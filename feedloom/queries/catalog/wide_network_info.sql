-- uses: first_listings observed_periods
SELECT c.resources_id, resource_pos AS resources_rowid, title, doc ->> 'type' AS type,
       doc ->> 'licence' AS licence, doc ->> '$.publisher.type' AS publisher_type,
       doc ->> '$.sub_types[*]' AS sub_types, doc ->> '$.tags[*]' AS tags,
       trim(resource ->> 'format') AS resources_format, resource ->> '$.schema.name' AS resources_schema_name,
       resource ->> '$.schema.version' AS resources_schema_version,
       (resource ->> 'filesize')::BIGINT AS resources_filesize, start_date, end_date, stops_count,
       agency_name, date_min_observed, date_max_observed, hors_periode, nb_stops_observed, nb_routes_observed
FROM first_listings c
JOIN listed_resources USING (doc_no, resource_pos)
LEFT JOIN observed_periods o ON o.resources_id = c.resources_id AND stands_for_resource
