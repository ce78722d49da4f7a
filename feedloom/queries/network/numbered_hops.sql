-- uses: served_stations trip_hops
SELECT h.*, a.node, b.node AS to_node
FROM trip_hops h
JOIN served_stations a ON a.dataset_id = h.dataset_id AND a.station_id = from_station
JOIN served_stations b ON b.dataset_id = h.dataset_id AND b.station_id = to_station
