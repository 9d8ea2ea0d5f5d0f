-- uses: tracked_sensor_records, stored_sensor_minutes, local_observations
WITH RECURSIVE records AS (
    SELECT *, timezone('UTC', instant) AS minute_ts, timezone(tz, instant)::DATE AS day
    FROM tracked_sensor_records JOIN (
        SELECT source_file, timezone('UTC', max(published_at)) AS arrived_at
        FROM sensor_readings GROUP BY source_file
    ) USING (source_file)
), minutes AS (
    SELECT station_id, day, run_at, minute_ts, temp_f
    FROM (SELECT DISTINCT station_id, day, arrived_at AS run_at FROM records)
    JOIN (
        SELECT *, floor(temp_c * 9 / 5 + 32 + 0.5)::INT AS temp_f FROM records
        UNION ALL BY NAME SELECT station_id, day, minute_ts, temp_f FROM stored_sensor_minutes
    ) USING (station_id, day)
    WHERE arrived_at IS NULL OR arrived_at <= run_at
    QUALIFY row_number() OVER (
        PARTITION BY station_id, run_at, minute_ts
        ORDER BY published_at DESC NULLS LAST, source_file DESC, rec_no DESC) = 1
), peaks AS (
    SELECT
        station_id, day, run_at, count(*)::INT AS row_count, max(temp_f) AS sensor_high_f,
        count(*) FILTER (temp_f = high)::INT AS occurrences,
        max(minute_ts) FILTER (temp_f = high) AS latest_high_ts
    FROM (SELECT *, max(temp_f) OVER (PARTITION BY station_id, day, run_at) AS high FROM minutes)
    GROUP BY station_id, day, run_at
), steps AS MATERIALIZED (
    SELECT
        *,
        (SELECT max(temp_f) FROM local_observations o
         WHERE o.station_id = p.station_id AND o.local_date = p.day AND o.landed_at <= p.run_at
        ) AS official_high_f,
        row_number() OVER (PARTITION BY station_id, day ORDER BY run_at) AS n
    FROM peaks p
), walk (station_id, day, n, reason, last_high, last_count) AS (
    SELECT DISTINCT station_id, day, 0::BIGINT, NULL::VARCHAR, NULL::INT, NULL::INT FROM steps
    UNION ALL
    SELECT
        s.station_id, s.day, s.n,
        CASE
            WHEN sensor_high_f IS NULL OR official_high_f IS NULL THEN NULL
            WHEN sensor_high_f = last_high AND last_count = 1 AND occurrences >= 2
                THEN 'high_tied_again'
            WHEN sensor_high_f <= official_high_f THEN NULL
            WHEN last_high IS NULL THEN 'first_alert'
            WHEN sensor_high_f > last_high THEN 'new_high'
        END AS raised,
        if(raised IS NULL, last_high, sensor_high_f), if(raised IS NULL, last_count, occurrences)
    FROM walk w JOIN steps s ON s.station_id = w.station_id AND s.day = w.day AND s.n = w.n + 1
)
SELECT steps.* EXCLUDE (n), reason FROM steps JOIN walk USING (station_id, day, n)
