-- uses: stop_stations stop_name_dictionary
WITH places AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id) AS n_places
    FROM (SELECT DISTINCT dataset_id, stop_name_red, round_even(latitude * 1000, 0) AS y,
                          round_even(longitude * 1000, 0) AS x
          FROM stop_stations JOIN stop_name_dictionary ON stop_name = station_name
          WHERE located)
)
SELECT a.dataset_id AS dataset_id_a, b.dataset_id AS dataset_id_b, a.n_places AS n_places_a,
       b.n_places AS n_places_b, count(*) / (a.n_places + b.n_places - count(*)) AS approx_similarity
FROM places a JOIN places b USING (stop_name_red, y, x)
WHERE a.dataset_id < b.dataset_id
GROUP BY 1, 2, 3, 4
HAVING approx_similarity >= 0.5
