SELECT url, arg_max(octet_length(content), archive_id) AS n_bytes
FROM feed_archives
WHERE date_extraction = DATE '2026-06-01'
GROUP BY url
