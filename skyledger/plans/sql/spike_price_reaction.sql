-- uses: spike_alerts, contract_catalog, priced_bars
WITH timed AS (
    SELECT file_path, c.market_ticker, reason, mid, volume, bar_ts - epoch(alerted_at) AS elapsed
    FROM spike_alerts a
    JOIN contract_catalog c ON c.station_id = a.station_id AND event_date = day AND has_bracket
        AND sensor_high_f BETWEEN coalesce(low_f, sensor_high_f) AND coalesce(high_f, sensor_high_f)
    LEFT JOIN priced_bars USING (market_ticker)
)
SELECT
    file_path, market_ticker, reason, arg_max(mid, elapsed) FILTER (elapsed <= 0) AS mid_before,
    arg_max(mid, elapsed) FILTER (elapsed > 0 AND elapsed <= 3600) AS mid_after,
    mid_after - mid_before AS move_cents,
    coalesce(sum(volume) FILTER (elapsed > 0 AND elapsed <= 3600), 0)::BIGINT AS volume_after
FROM timed
GROUP BY file_path, market_ticker, reason
