-- uses: departure_gaps
SELECT dataset_id, route_id, from_station, to_station, count(*) AS n_departures, min(gap) AS min_gap,
       median(gap) AS median_gap, max(gap) AS max_gap, sum(gap::BIGINT * gap) / (2 * sum(gap)) AS mean_wait
FROM departure_gaps
GROUP BY dataset_id, route_id, from_station, to_station
HAVING n_departures > 1
