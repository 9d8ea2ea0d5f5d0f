WITH marked AS (
    SELECT *, coalesce(
        obs_time IS NOT NULL AND temp_c IS NOT NULL
        AND icao_id IN (SELECT station_id FROM stations), false) AS usable
    FROM observations
), judged AS (
    SELECT
        icao_id, timezone('UTC', landed_at)::DATE AS landed_date,
        CASE
            WHEN NOT usable THEN 'unusable'
            WHEN row_number() OVER arrivals = 1 THEN 'new'
            WHEN temp_c = lag(temp_c) OVER arrivals
                AND raw_ob IS NOT DISTINCT FROM lag(raw_ob) OVER arrivals THEN 'repeated'
            ELSE 'corrected'
        END AS verdict,
        floor(epoch(landed_at))::BIGINT - obs_time AS lag_seconds
    FROM marked
    WINDOW arrivals AS (PARTITION BY icao_id, obs_time, usable ORDER BY landed_at, file_path, rec_no)
)
SELECT
    icao_id, landed_date,
    count(*) FILTER (verdict = 'unusable') AS unusable_rows,
    count(*) FILTER (verdict = 'new') AS new_rows,
    count(*) FILTER (verdict = 'repeated') AS repeated_rows,
    count(*) FILTER (verdict = 'corrected') AS corrected_rows,
    count(*) FILTER (verdict = 'new' AND lag_seconds > 3600) AS late_rows,
    max(lag_seconds) FILTER (verdict = 'new') AS max_lag_seconds
FROM judged
GROUP BY ALL
