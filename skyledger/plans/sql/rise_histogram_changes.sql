-- Each day is counted as it was known at a publication and at the one before, with opposite signs.
-- uses: local_observations
WITH reports AS (FROM local_observations WHERE temp_c IS NOT NULL), moments AS (
    SELECT DISTINCT
        station_id, local_date, unnest([1, -1]) AS sign,
        time_bucket(INTERVAL 6 HOUR, landed_at - INTERVAL 1 MICROSECOND) + INTERVAL 6 HOUR AS lookup_at
    FROM reports
), known AS (
    SELECT * REPLACE (temp_c::DECIMAL(18, 9) AS temp_c)
    FROM moments JOIN reports USING (station_id, local_date)
    WHERE landed_at <= if(sign = 1, lookup_at, lookup_at - INTERVAL 6 HOUR)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, lookup_at, sign, obs_ts ORDER BY file_path DESC, rec_no DESC) = 1
), samples AS (
    SELECT
        *, round(max(temp_c) OVER (day ORDER BY obs_ts) * 1.8 + 32, 2) AS high,
        round((max(temp_c) OVER day - max(temp_c) OVER (day ORDER BY obs_ts)) * 1.8, 2) AS rise
    FROM known WINDOW day AS (PARTITION BY station_id, local_date, lookup_at, sign)
)
SELECT
    station_id, local_date, lookup_at, hour(obs_local)::INT AS hour_local,
    (high >= 60)::INT + (high >= 70)::INT AS bucket_id, rise::DOUBLE AS remaining_delta_f,
    sum(sign)::BIGINT AS samples
FROM samples GROUP BY ALL HAVING sum(sign) != 0
