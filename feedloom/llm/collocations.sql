WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, words[start : start + length - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - length + 2)) AS start FROM pieces, range(1, 5) lengths(length))
    GROUP BY 1, 2 HAVING f >= 30
), candidates AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) >= 2
), kept AS (
    SELECT * FROM candidates c ANTI JOIN candidates longer
    ON longer.lang = c.lang AND len(longer.words) > len(c.words) AND 100 * longer.f >= 80 * c.f
        AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r, 2000000 * c.f // (head.f + rest.f) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM kept) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[: cut]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[cut + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
QUALIFY rank <= 2000
