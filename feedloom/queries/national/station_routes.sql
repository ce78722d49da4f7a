-- uses: stored_feed_status stop_name_dictionary main_mode_by_agency
WITH kept AS (
    SELECT dataset_id, station_id, route_id, freq_ppm_max, route_short_name, route_type
    FROM peak_frequency
    JOIN main_mode_by_agency USING (dataset_id, route_id)
    JOIN stored_feed_status USING (dataset_id)
    WHERE rank_in_feed = 1 AND result = 'success'
    QUALIFY row_number() OVER (PARTITION BY dataset_id, station_id, route_short_name
                               ORDER BY freq_ppm_max DESC, route_id) = 1
), long_names AS (
    SELECT dataset_id, route_id, string_split(lower(route_long_name), '') AS letters FROM route_directory
)
SELECT k.dataset_id, k.dataset_id || '_' || station_id AS stop_id, k.dataset_id || '_' || k.route_id AS route_id,
       display_name AS stop_name, stop_name_red, route_type, route_short_name,
       regexp_replace(array_to_string(
           [if(i > 1 AND regexp_matches(letters[i - 1], '[\pL\pN]'), c, upper(c)) FOR c, i IN letters], ''),
           '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS route_long_name,
       agency_id, agency_name, agency_lang, freq_ppm_max, ligne_ad, ligne_ad_partiel,
       '2026-06-01' AS date_extraction, latitude, longitude,
       coalesce(nullif(regexp_extract(k.dataset_id || '_' || station_id, '[\pL\pN_]+$'), ''), stop_name_red)
           AS stop_id_red,
       coalesce(nullif(regexp_extract(k.dataset_id || '_' || k.route_id, '[\pL\pN_]+$'), ''), route_short_name)
           AS route_id_red
FROM kept k
JOIN long_names USING (dataset_id, route_id)
JOIN route_agencies USING (dataset_id, route_id)
JOIN on_demand_routes USING (dataset_id, route_id)
LEFT JOIN first_stops s ON s.dataset_id = k.dataset_id AND s.stop_id = k.station_id
LEFT JOIN stop_name_dictionary d ON d.stop_name = s.stop_name
