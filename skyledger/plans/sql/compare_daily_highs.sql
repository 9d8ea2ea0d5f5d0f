-- uses: sensor_files, snapshot_peaks, daily_temperature_range
WITH newest AS (
    SELECT file_path FROM sensor_files
    QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY modified_at DESC, file_path DESC) = 1
)
SELECT
    p.station_id, p.day, p.file_path, p.high_f AS sensor_high_f, p.occurrences,
    r.high_f AS official_high_f, p.high_f - r.high_f AS difference_f, difference_f > 0 AS sensor_above
FROM newest JOIN snapshot_peaks p USING (file_path)
JOIN daily_temperature_range r ON r.station_id = p.station_id AND r.local_date = p.day
WHERE p.high_f IS NOT NULL
