WITH names AS (
    SELECT stop_name, count(*) AS n_stops, string_split(lower(stop_name), '') AS letters
    FROM stops WHERE stop_name IS NOT NULL GROUP BY stop_name
), plain AS (
    -- DuckDB has no NFKD, so full-width letters and the common ligatures are unfolded by hand.
    SELECT *, replace(replace(strip_accents(array_to_string(
               [if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c) FOR c IN letters], '')),
           'ﬁ', 'fi'), 'ﬂ', 'fl') AS text
    FROM names
), worded AS (
    SELECT *, [CASE w WHEN 'avenue' THEN 'av' WHEN 'boulevard' THEN 'bd' WHEN 'chemin' THEN 'ch'
                      WHEN 'route' THEN 'rte' WHEN 'saint' THEN 'st' WHEN 'sainte' THEN 'ste' ELSE w END
               FOR w IN regexp_extract_all(text, '\pL+')
               IF length(w) > 1 AND NOT list_contains(string_split(
                   'arrivee au aux ce dans de depart des du elle elles en et hall il ils je la le les mon ne '
                   || 'nous ou par pas plus pour que qui rer sa se ses son sous sur terminus ton tu un une vous',
                   ' '), w)] AS words
    FROM plain
)
SELECT stop_name,
       if(len(words) > 0, array_to_string(words, ' '), lower(stop_name)) AS stop_name_red,
       regexp_replace(coalesce(array_to_string(
           [if(i > 1 AND regexp_matches(letters[i - 1], '[\pL\pN]'), c, upper(c)) FOR c, i IN letters], ''), ''),
           '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS display_name,
       n_stops
FROM worded
