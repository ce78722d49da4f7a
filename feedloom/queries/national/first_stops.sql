WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(stop_lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(stop_lat AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(stop_lon, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(stop_lon AS DOUBLE) END AS longitude
    FROM stops
    WHERE stop_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY dataset_id, stop_id)
)
SELECT *, coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0),
                   false) AS located
FROM parsed
