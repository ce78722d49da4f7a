-- uses: feed_status national_stops aggregate_matches download_feeds
SELECT coalesce(result, 'total') AS result, count(*) AS n_feeds,
       coalesce(sum((SELECT count(*) FROM station_routes r WHERE r.dataset_id = s.dataset_id)), 0)::BIGINT
           AS n_station_routes,
       coalesce(sum((SELECT count(*) FROM national_stops n WHERE n.dataset_id = s.dataset_id)), 0)::BIGINT
           AS n_national_rows,
       count(*) FILTER (dataset_id IN (SELECT resources_id::VARCHAR FROM aggregate_matches
                                       WHERE agregat_resources_id IS NOT NULL)) AS n_matched,
       count(*) FILTER (dataset_id IN (SELECT resources_id::VARCHAR FROM download_feeds
                                       WHERE NOT downloaded)) AS n_failed_downloads
FROM feed_status s
GROUP BY ROLLUP (s.result)
