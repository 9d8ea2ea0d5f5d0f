-- uses: sensor_files
SELECT
    station_id, day, max(file_path) FILTER (NOT is_final) AS promoted_path,
    'raw/sensor/' || station_id || '/' || day || '/final.csv' AS final_path,
    arg_max(body, file_path) FILTER (NOT is_final) AS final_body,
    (count(*) FILTER (NOT is_final))::INT AS superseded_count,
    bool_or(file_path = 'raw/sensor/' || station_id || '/' || day || '/final.csv') AS replaced_final
FROM sensor_files JOIN stations USING (station_id)
WHERE day < timezone(tz, timezone('UTC', (SELECT max(modified_at) FROM sensor_files)))::DATE
GROUP BY station_id, day
HAVING superseded_count > 0
