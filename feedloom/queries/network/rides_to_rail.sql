-- uses: station_walks day_timetable
WITH RECURSIVE calls AS (
    FROM day_timetable JOIN served_stations USING (dataset_id, station_id)
), legs AS (
    SELECT DISTINCT a.node, b.node AS exit
    FROM calls a JOIN calls b USING (dataset_id, route_id, trip_id)
    WHERE a.position < b.position
), reached (node, rides) USING KEY (node) AS (
    SELECT DISTINCT to_node, 0 FROM served_stations JOIN station_walks USING (node) WHERE is_rail
    UNION ALL
    SELECT DISTINCT w.to_node, rides + 1
    FROM reached r JOIN legs ON exit = r.node JOIN station_walks w ON w.node = legs.node
    WHERE w.to_node NOT IN (SELECT node FROM recurring.reached)
)
SELECT dataset_id, station_id, rides FROM served_stations LEFT JOIN reached USING (node)
