-- uses: narrow_catalog_export
SELECT doc_no, resource_pos, resource_id, dataset_title,
       strip_accents(translate(lower(
           [substr(dataset_title, instr(dataset_title, m) + length(m))
            FOR m IN ['interurbains des ', 'de ', 'du ', 'd''']
            IF instr(dataset_title, m) BETWEEN 1 AND length(dataset_title) - length(m)][1]), '-_', '  '))
           AS region_text,
       CASE region_text WHEN 'centre val de loire' THEN '24' WHEN 'normandie' THEN '28'
                        WHEN 'grand est' THEN '44' WHEN 'pays de la loire' THEN '52' WHEN 'bretagne' THEN '53'
                        WHEN 'nouvelle aquitaine' THEN '75' WHEN 'auvergne rhone alpes' THEN '84'
       END AS region_code
FROM narrow_catalog_export
WHERE contains(lower(dataset_title), 'agrégat') OR contains(lower(dataset_title), 'agregat')
