-- uses: first_listings observed_periods
WITH declared AS (
    SELECT resources_id, stops_count,
           CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') THEN try_cast(start_date AS DATE) END AS starts,
           CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS ends
    FROM first_listings
)
SELECT dataset_id, resources_id, (first_day - starts)::INT AS start_gap_days,
       (last_day - ends)::INT AS end_gap_days, nb_stops_observed - stops_count AS stops_gap,
       coalesce(starts <= DATE '2026-06-01' AND DATE '2026-06-01' <= ends AND hors_periode, false)
           AS falsely_current
FROM observed_periods JOIN declared USING (resources_id)
