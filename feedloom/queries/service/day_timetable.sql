-- uses: day_calls
WITH once AS (
    SELECT dataset_id, route_id, trip_id, try_cast(stop_sequence AS INT) AS sequence_no, stop_id, station_id,
           CASE WHEN regexp_full_match(arrival_time, ' *\d{1,3}:[0-5]\d:[0-5]\d *')
                THEN split_part(arrival_time, ':', 1)::INT * 3600 + split_part(arrival_time, ':', 2)::INT * 60
                     + split_part(arrival_time, ':', 3)::INT END AS seconds
    FROM day_calls
    WHERE regexp_full_match(stop_sequence, '\d{1,9}')
    QUALIFY row_number() OVER (PARTITION BY dataset_id, route_id, trip_id, sequence_no
                               ORDER BY seconds NULLS LAST, stop_id) = 1
)
SELECT dataset_id, route_id, trip_id,
       row_number() OVER (PARTITION BY dataset_id, route_id, trip_id ORDER BY sequence_no)::INT AS position,
       sequence_no, stop_id, station_id, seconds
FROM once
