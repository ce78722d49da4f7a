-- uses: first_listings url_answers
SELECT resources_id, slug, coalesce(a.url, b.url) IS NOT NULL AS downloaded,
       CASE WHEN a.url IS NOT NULL THEN 'url' WHEN b.url IS NOT NULL THEN 'original_url' END AS source,
       CASE WHEN downloaded THEN '2026-06-01/' || resources_id || '/gtfs.zip' END AS destfile,
       coalesce(a.n_bytes, b.n_bytes) AS n_bytes
FROM first_listings
LEFT JOIN url_answers a ON a.url = resources_url
LEFT JOIN url_answers b ON b.url = resources_original_url
