-- uses: sensor_minutes
SELECT
    station_id, local_date, count(*) AS minutes, count(*) - count(temp_f) AS missing_minutes,
    max(temp_f) AS high_f, min(temp_f) AS low_f, count(*) FILTER (temp_f = high) AS occurrences,
    max(minute_ts) FILTER (temp_f = high) AS last_high_ts
FROM (SELECT *, max(temp_f) OVER (PARTITION BY station_id, local_date) AS high FROM sensor_minutes)
GROUP BY ALL
