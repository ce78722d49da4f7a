-- uses: stop_name_dictionary
SELECT word, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_words
FROM (SELECT unnest(string_split(stop_name_red, ' ')) AS word
      FROM stops JOIN stop_name_dictionary USING (stop_name))
WHERE word != ''
GROUP BY word
QUALIFY 200 * approx_count >= total_words
