-- uses: stop_stations
WITH measured AS (
    SELECT s.*,
           CASE WHEN s.located AND p.located THEN 2 * 6371000 * asin(least(1, sqrt(
               sin(radians(p.latitude - s.latitude) / 2) ^ 2
               + cos(radians(s.latitude)) * cos(radians(p.latitude))
                 * sin(radians(p.longitude - s.longitude) / 2) ^ 2))) END AS distance
    FROM first_stops s JOIN stop_stations p USING (dataset_id, stop_id)
)
SELECT dataset_id, stop_id,
       CASE WHEN coalesce(trim(stop_lat, ' '), '') = '' OR coalesce(trim(stop_lon, ' '), '') = '' THEN 'missing'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'malformed'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out of range'
            WHEN distance > 500 THEN 'far from station' END AS issue,
       stop_lat, stop_lon, distance AS metres
FROM measured
WHERE issue IS NOT NULL
