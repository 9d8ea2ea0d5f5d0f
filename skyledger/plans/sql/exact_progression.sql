-- The progression of each day in exact decimals.
-- uses: clean_observations
WITH highs AS (
    SELECT
        station_id, obs_ts, local_date, hour(obs_local)::INT AS hour_local,
        max(temp_c::DECIMAL(18, 9)) OVER (PARTITION BY station_id, local_date ORDER BY obs_ts) AS so_far,
        max(temp_c::DECIMAL(18, 9)) OVER (PARTITION BY station_id, local_date) AS at_end
    FROM clean_observations
)
SELECT
    station_id, obs_ts, local_date, hour_local,
    round(so_far * 1.8 + 32, 2) AS running_max_f,
    round(at_end * 1.8 + 32, 2) AS final_max_f,
    round((at_end - so_far) * 1.8, 2)::DECIMAL(18, 4) AS rise,
    CASE WHEN running_max_f < 60 THEN 0 WHEN running_max_f < 70 THEN 1 ELSE 2 END AS bucket_id
FROM highs
