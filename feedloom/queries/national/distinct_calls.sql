-- uses: stop_stations
SELECT dataset_id, trip_id, stop_id, station_id, stop_sequence, arrival_time,
       coalesce(c.pickup_type, '0') AS pickup_type, coalesce(c.drop_off_type, '0') AS drop_off_type,
       coalesce(c.pickup_type, '0') = '0' OR coalesce(c.drop_off_type, '0') = '0' AS regular,
       CASE WHEN regexp_full_match(split_part(arrival_time, ':', 1), ' *\d{1,9} *')
            THEN split_part(arrival_time, ':', 1)::INT END AS hour
FROM (SELECT DISTINCT * EXCLUDE (departure_time) FROM stop_times) c
JOIN stop_stations USING (dataset_id, stop_id)
