-- uses: header_checks
WITH periods AS (
    SELECT dataset_id, min(date) AS date_min_observed, max(date) AS date_max_observed
    FROM (SELECT dataset_id, date FROM calendar_dates
          UNION ALL SELECT dataset_id, unnest([start_date, end_date]) FROM calendar)
    GROUP BY dataset_id
)
SELECT dataset_id,
       CASE WHEN regexp_full_match(dataset_id, '\d{1,18}') THEN dataset_id::BIGINT END AS resources_id,
       CASE WHEN list_contains(fields, 'agency.agency_name') THEN coalesce(
           (SELECT string_agg(DISTINCT a.agency_name, ', ' ORDER BY a.agency_name)
            FROM agency a WHERE a.dataset_id = f.dataset_id), '') END AS agency_name,
       date_min_observed, date_max_observed,
       coalesce('20260601' NOT BETWEEN date_min_observed AND date_max_observed, true) AS hors_periode,
       (SELECT count(*) FROM stops s WHERE s.dataset_id = f.dataset_id) AS nb_stops_observed,
       (SELECT count(*) FROM routes r WHERE r.dataset_id = f.dataset_id) AS nb_routes_observed
FROM header_checks f
LEFT JOIN periods USING (dataset_id)
WHERE fault IS NULL
