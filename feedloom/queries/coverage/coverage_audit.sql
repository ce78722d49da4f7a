-- uses: aggregate_regions
SELECT aom_name AS aom_manquante, siren, region_name AS region, dataset_title AS agregat
FROM aggregate_regions
JOIN listed_resources USING (doc_no, resource_pos)
JOIN authorities USING (region_code)
WHERE siren IS NULL
   OR NOT list_contains(
          [(o ->> 'siren') FOR o IN json_extract(doc, '$.legal_owners[*]') IF (o ->> 'type') = 'aom'], siren)
      AND siren NOT IN ('200052264', '200053403', '200053726', '200053742', '200053759', '200053767',
                        '200053791', '200076958', '229850003', '231300021', '233500016', '234400034',
                        '234500023', '239730013', '990000003')
