-- The minutes in the newest stored file of each day that has new readings.
-- uses: sensor_minutes, sensor_files, scan_sensor_snapshots
WITH newest AS (
    SELECT max(file_path) AS file_path FROM sensor_files
    WHERE (station_id, day) IN (SELECT (station_id, local_date) FROM sensor_minutes)
    GROUP BY station_id, day
)
SELECT
    l.*, timezone(tz, valid_local) - INTERVAL 1 HOUR AS hour_before,
    timezone('UTC', if(timezone(tz, hour_before) = valid_local, hour_before, timezone(tz, valid_local)))
        AS minute_ts,
    strftime(timezone(tz, timezone('UTC', minute_ts)), '%-m/%-d/%Y %H:%M') AS shown
FROM scan_sensor_snapshots l JOIN newest USING (file_path) JOIN stations USING (station_id)
WHERE valid_local::DATE = day
QUALIFY row_number() OVER (PARTITION BY station_id, minute_ts ORDER BY line_pos DESC) = 1
