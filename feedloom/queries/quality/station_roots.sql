-- uses: stop_stations
WITH RECURSIVE walk AS (
    SELECT dataset_id, stop_id, stop_id AS reached, []::VARCHAR[] AS passed FROM stop_stations
    UNION ALL
    SELECT w.dataset_id, w.stop_id, s.station_id, list_append(passed, reached)
    FROM walk w JOIN stop_stations s ON s.dataset_id = w.dataset_id AND s.stop_id = w.reached
    WHERE s.station_id != s.stop_id AND NOT list_contains(passed, reached)
)
SELECT w.dataset_id, w.stop_id,
       CASE WHEN s.stop_id IS NULL THEN 'dangling' WHEN s.station_id = s.stop_id THEN 'root' ELSE 'cycle' END
           AS outcome,
       if(outcome = 'root', reached, NULL) AS root_id, if(outcome = 'root', len(passed)::INT, NULL) AS depth
FROM walk w LEFT JOIN stop_stations s ON s.dataset_id = w.dataset_id AND s.stop_id = w.reached
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY w.dataset_id, w.stop_id)
