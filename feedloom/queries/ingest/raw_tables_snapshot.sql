-- uses: header_checks
SELECT dataset_id, '2026-06-01' AS date_extraction, dataset_id || '_' || trip_id AS trip_id,
       dataset_id || '_' || stop_id AS stop_id,
       stop_sequence, arrival_time, departure_time, pickup_type, drop_off_type
FROM stop_times
WHERE dataset_id IN (SELECT dataset_id FROM header_checks WHERE fault IS NULL)
