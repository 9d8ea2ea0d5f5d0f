-- uses: sensor_files, scan_sensor_snapshots
WITH marked AS (
    SELECT *, valid IS NOT NULL
        AND temp_f = max(temp_f) FILTER (valid IS NOT NULL) OVER (PARTITION BY file_path) AS at_peak
    FROM scan_sensor_snapshots
)
SELECT
    f.file_path, f.station_id, f.day, max(temp_f) FILTER (at_peak) AS high_f,
    (count(*) FILTER (at_peak))::INT AS occurrences,
    string_agg(valid, ', ' ORDER BY line_pos) FILTER (at_peak) AS occurrence_times,
    arg_max(valid, line_pos) FILTER (at_peak) AS latest_high_time,
    count(line_pos)::INT AS row_count
FROM sensor_files f LEFT JOIN marked USING (file_path)
GROUP BY ALL
