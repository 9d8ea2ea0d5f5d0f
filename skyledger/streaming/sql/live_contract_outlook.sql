-- uses: kept_poll_records, metar_incremental_ingest, blended_rise_model, contract_catalog
WITH reports AS (
    SELECT
        i.*, timezone(tz, to_timestamp(obs_time))::DATE AS market_date,
        hour(timezone(tz, to_timestamp(obs_time)))::INT AS hour_local
    FROM metar_incremental_ingest i JOIN stations USING (station_id)
    JOIN kept_poll_records k USING (station_id, record_id, poll_id)
    WHERE k.parts[1] = station_id AND obs_time IS NOT NULL AND temp_c IS NOT NULL
), stored AS (
    SELECT station_id, timezone(tz, to_timestamp(obs_time))::DATE AS market_date, max(temp_c) AS max_c
    FROM observations JOIN stations ON icao_id = station_id
    GROUP BY ALL
), highs AS (
    SELECT *, round(greatest(max_c, max(temp_c) OVER (
        PARTITION BY station_id, market_date ORDER BY polled_at, poll_id
    ))::DECIMAL(18, 9) * 1.8 + 32, 2) AS so_far
    FROM reports LEFT JOIN stored USING (station_id, market_date)
), projected AS (
    SELECT
        h.*, so_far + p25::DECIMAL(12, 2) AS low, so_far + median::DECIMAL(12, 2) AS middle,
        so_far + p75::DECIMAL(12, 2) AS high
    FROM highs h LEFT JOIN blended_rise_model m
        ON m.station_id = h.station_id AND m.hour_local = h.hour_local
        AND bucket_id = (so_far >= 60)::INT + (so_far >= 70)::INT
)
SELECT
    p.station_id, record_id, market_ticker, market_date, hour_local,
    so_far::DOUBLE AS running_max_f, low::DOUBLE AS projected_p25_f,
    middle::DOUBLE AS projected_median_f, high::DOUBLE AS projected_p75_f,
    CASE
        WHEN floor(so_far + 0.5) > high_f THEN 'ruled_out'
        WHEN floor(so_far + 0.5) >= low_f AND high_f IS NULL THEN 'secured'
        WHEN middle IS NULL THEN 'no_model'
        WHEN floor(middle + 0.5) BETWEEN coalesce(low_f, -999) AND coalesce(high_f, 999) THEN 'expected'
        ELSE 'open'
    END AS outlook
FROM projected p JOIN contract_catalog c
    ON c.station_id = p.station_id AND event_date = market_date AND has_bracket
