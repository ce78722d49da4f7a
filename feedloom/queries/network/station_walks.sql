-- uses: served_stations
WITH placed AS MATERIALIZED (
    SELECT node, latitude, longitude, floor(latitude / 0.003)::INT AS band FROM served_stations WHERE located
)
SELECT a.node, b.node AS to_node,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS metres
FROM placed a
JOIN (SELECT * REPLACE (band + unnest([-1, 0, 1]) AS band) FROM placed) b USING (band)
WHERE a.node != b.node AND metres <= 300
UNION ALL
SELECT node, node, 0 FROM served_stations
