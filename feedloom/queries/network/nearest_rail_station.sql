-- uses: served_stations
WITH placed AS MATERIALIZED (
    SELECT *, floor(latitude / 0.1)::INT AS band FROM served_stations WHERE located
), near AS MATERIALIZED (
    SELECT a.node, b.node AS rail_node, b.dataset_id AS rail_dataset_id, b.station_id AS rail_station_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS metres
    FROM placed a
    JOIN (SELECT * REPLACE (band + unnest([-1, 0, 1]) AS band) FROM placed WHERE is_rail) b USING (band)
    WHERE metres <= 10000
)
SELECT dataset_id, station_id, rail_dataset_id, rail_station_id, metres
FROM placed LEFT JOIN near USING (node)
QUALIFY row_number() OVER (PARTITION BY node ORDER BY metres, rail_node) = 1
