-- uses: sensor_files, scan_sensor_snapshots
WITH newest AS (
    SELECT station_id, day, max(file_path) AS file_path FROM sensor_files WHERE NOT is_final GROUP BY ALL
), usable AS (
    SELECT
        file_path, valid_local, temp_f,
        row_number() OVER (PARTITION BY file_path ORDER BY valid_local DESC, line_pos DESC) AS age
    FROM scan_sensor_snapshots
    WHERE valid_local IS NOT NULL AND temp_f IS NOT NULL
)
SELECT
    station_id, day, file_path, count(age)::INT AS usable_rows, max(valid_local) AS latest_local,
    arg_min(temp_f, age) AS latest_temp_f, max(temp_f) AS day_high_f,
    string_agg(temp_f::VARCHAR, ', ' ORDER BY age DESC) FILTER (age <= 12) AS last_temps
FROM newest LEFT JOIN usable USING (file_path)
GROUP BY ALL
