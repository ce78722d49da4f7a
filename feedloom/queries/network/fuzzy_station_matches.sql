-- uses: named_walks
WITH differing AS MATERIALIZED (
    SELECT *, array_to_string(list_distinct(string_split(name_a || name_b, '')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM (FROM named_walks OFFSET 0)  -- Keeps DuckDB from joining all stations on the inequalities below.
    WHERE node < to_node AND dataset_id_a != dataset_id_b AND length(name_a) >= 5 AND length(name_b) >= 5
)
-- DuckDB counts edits in bytes, so each pair of names is first spelt with one byte per letter.
SELECT dataset_id_a, station_id_a, dataset_id_b, station_id_b, name_a, name_b,
       levenshtein(translate(name_a, alphabet, bytes), translate(name_b, alphabet, bytes))::INT AS edits, metres
FROM differing
WHERE edits IN (1, 2)
