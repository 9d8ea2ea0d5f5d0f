-- uses: sensor_minutes
SELECT
    station_id, minute_ts AS last_seen, lead(minute_ts) OVER in_time AS next_seen,
    date_diff('minute', last_seen, next_seen) AS gap_minutes,
    temp_f AS temp_before_f, lead(temp_f) OVER in_time AS temp_after_f
FROM sensor_minutes
WHERE temp_f IS NOT NULL
WINDOW in_time AS (PARTITION BY station_id ORDER BY minute_ts)
QUALIFY gap_minutes > 30
