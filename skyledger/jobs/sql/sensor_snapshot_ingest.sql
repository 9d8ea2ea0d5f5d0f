-- uses: sensor_minutes, stored_sensor_minutes
SELECT station_id, minute_ts, local_date, valid, temp_f, 'new' AS origin FROM sensor_minutes
UNION ALL
SELECT station_id, minute_ts, day, shown, temp_f, 'stored'
FROM stored_sensor_minutes ANTI JOIN sensor_minutes USING (station_id, minute_ts)
