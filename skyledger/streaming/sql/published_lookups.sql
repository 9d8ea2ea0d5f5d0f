-- Every station's model at every sixth hour in which an observation landed or a day of one ended,
-- each built from scratch.
-- uses: local_observations
WITH moments AS (
    SELECT time_bucket(INTERVAL 6 HOUR, landed_at) AS lookup_at FROM local_observations
    UNION
    SELECT time_bucket(INTERVAL 6 HOUR, timezone('UTC', max(landed_at))) FROM observations
    UNION
    SELECT local_date + to_hours(unnest([24, 30])) FROM local_observations
), runs AS (
    SELECT station_id, timezone(tz, timezone('UTC', lookup_at))::DATE AS event_date, lookup_at
    FROM stations, moments WHERE lookup_at IS NOT NULL
), known AS (
    SELECT station_id, lookup_at, obs_ts, obs_local, local_date, temp_c::DECIMAL(18, 9) AS temp_c
    FROM runs JOIN local_observations USING (station_id)
    WHERE landed_at <= lookup_at AND temp_c IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, lookup_at, obs_ts ORDER BY file_path DESC, rec_no DESC) = 1
), highs AS (
    SELECT
        *, max(temp_c) OVER (PARTITION BY station_id, lookup_at, local_date ORDER BY obs_ts) AS so_far,
        max(temp_c) OVER (PARTITION BY station_id, lookup_at, local_date) AS at_end,
        local_date >= max(local_date) OVER (PARTITION BY station_id, lookup_at) - 7 AS is_recent
    FROM known
), samples AS (
    SELECT
        station_id, lookup_at, hour(obs_local)::INT AS hour_local,
        round((at_end - so_far) * 1.8, 2)::DECIMAL(18, 4) AS rise, round(so_far * 1.8 + 32, 2) AS high,
        unnest(['all', if(is_recent, 'recent', 'old'), ((high >= 60)::INT + (high >= 70)::INT)::VARCHAR])
            AS part
    FROM highs
), summaries AS (
    SELECT
        station_id, lookup_at, hour_local, part, count(*) AS samples,
        (((sum(rise) * 200)::BIGINT + count(*)) // (2 * count(*))) * 0.01 AS mean,
        round(quantile_cont(rise * 100::DOUBLE, 0.25)::DECIMAL(18, 2)) * 0.01 AS p25,
        round(quantile_cont(rise * 100::DOUBLE, 0.5)::DECIMAL(18, 2)) * 0.01 AS p50,
        round(quantile_cont(rise * 100::DOUBLE, 0.75)::DECIMAL(18, 2)) * 0.01 AS p75
    FROM samples GROUP BY station_id, lookup_at, hour_local, part
), models AS (
    SELECT
        station_id, lookup_at, hour_local, b.part::INT AS bucket_id,
        ['<60', '60-69', '70+'][b.part::INT + 1] AS temp_bucket,
        round(b.mean + 0.3 * coalesce(r.mean - a.mean, 0), 2)::DOUBLE AS avg_remaining,
        round(b.p25 + 0.3 * coalesce(r.p25 - a.p25, 0), 2)::DOUBLE AS p25,
        round(b.p50 + 0.3 * coalesce(r.p50 - a.p50, 0), 2)::DOUBLE AS median,
        round(b.p75 + 0.3 * coalesce(r.p75 - a.p75, 0), 2)::DOUBLE AS p75,
        b.samples AS hist_samples
    FROM (FROM summaries WHERE part IN ('0', '1', '2') AND samples >= 10) b
    JOIN (FROM summaries WHERE part = 'all') a USING (station_id, lookup_at, hour_local)
    LEFT JOIN (FROM summaries WHERE part = 'recent' AND samples >= 5) r
        USING (station_id, lookup_at, hour_local)
)
FROM runs LEFT JOIN models USING (station_id, lookup_at)
