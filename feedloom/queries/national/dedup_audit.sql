-- uses: dedup_steps
SELECT dataset_id, stop_id, route_id, freq_ppm_max, step AS reason, winner.dataset_id AS winner_dataset_id,
       winner.stop_id AS winner_stop_id, winner.route_id AS winner_route_id, -winner.lack AS winner_freq
FROM dedup_steps WHERE me != winner
UNION ALL BY NAME
SELECT dataset_id, stop_id, route_id, freq_ppm_max, 'no latitude' AS reason
FROM station_routes WHERE latitude IS NULL
