-- uses: national_stops
WITH rows_of_cells AS (
    SELECT *, floor(latitude / 0.005)::INT + unnest(range(-2, 3)) AS y,
           least(ceil(1 / cos(radians(least(abs(latitude) + 0.01, 89.9999)))) + 1, 36000)::INT AS span
    FROM national_stops
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
), cells AS (
    SELECT *, (floor(longitude / 0.005)::INT + unnest(range(-span, span)) + 108000) % 72000 - 36000 AS x
    FROM rows_of_cells WHERE y BETWEEN -18000 AND 17999
), measured AS (
    SELECT *, 2 * 6371000 * asin(least(1, sqrt(
               sin(radians((y + 0.5) * 0.005 - latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians((y + 0.5) * 0.005))
                 * sin(radians((x + 0.5) * 0.005 - longitude) / 2) ^ 2))) AS metres
    FROM cells
)
SELECT y::INT AS cell_y, x::INT AS cell_x, count(DISTINCT [dataset_id, stop_id]) AS n_stations,
       sum(freq_ppm_max)::BIGINT AS peak_calls, max(freq_ppm_max) AS best_freq, min(metres) AS nearest_metres
FROM measured
WHERE metres <= 500
GROUP BY y, x
