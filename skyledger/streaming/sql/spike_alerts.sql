-- uses: sensor_files, snapshot_peaks, local_observations
WITH RECURSIVE steps AS (
    SELECT
        p.*, f.modified_at,
        (SELECT max(temp_f) FROM local_observations o
         WHERE o.station_id = p.station_id AND o.local_date = p.day AND o.landed_at <= f.modified_at
        ) AS official,
        row_number() OVER (PARTITION BY p.station_id, p.day ORDER BY f.modified_at, p.file_path) AS n
    FROM snapshot_peaks p JOIN sensor_files f USING (file_path)
), walk (station_id, day, n, reason, last_high, last_count) AS (
    SELECT DISTINCT station_id, day, 0::BIGINT, NULL::VARCHAR, NULL::INT, NULL::INT FROM steps
    UNION ALL
    SELECT
        s.station_id, s.day, s.n,
        CASE
            WHEN s.high_f IS NULL OR s.official IS NULL THEN NULL
            WHEN s.high_f = w.last_high AND w.last_count = 1 AND s.occurrences >= 2
                THEN 'high_tied_again'
            WHEN s.high_f <= s.official THEN NULL
            WHEN w.last_high IS NULL THEN 'first_alert'
            WHEN s.high_f > w.last_high THEN 'new_high'
        END AS raised,
        if(raised IS NULL, w.last_high, s.high_f), if(raised IS NULL, w.last_count, s.occurrences)
    FROM walk w JOIN steps s ON s.station_id = w.station_id AND s.day = w.day AND s.n = w.n + 1
)
SELECT
    file_path, station_id, day, modified_at AS alerted_at, reason, high_f AS sensor_high_f,
    official AS official_high_f, high_f - official AS difference_f, occurrences, occurrence_times,
    row_count
FROM walk JOIN steps USING (station_id, day, n)
WHERE reason IS NOT NULL
