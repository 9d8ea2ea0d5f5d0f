-- uses: tracked_sensor_records
SELECT
    station_id, timezone('UTC', instant) AS minute_ts, timezone(tz, instant)::DATE AS local_date,
    strftime(timezone(tz, instant), '%-m/%-d/%Y %H:%M') AS valid,
    floor(temp_c * 9 / 5 + 32 + 0.5)::INT AS temp_f, source_file,
    count(*) OVER (PARTITION BY station_id, instant) AS versions
FROM tracked_sensor_records
QUALIFY row_number() OVER (
    PARTITION BY station_id, instant ORDER BY published_at DESC, source_file DESC, rec_no DESC) = 1
