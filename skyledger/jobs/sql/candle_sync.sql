-- uses: contract_days, priced_bars
SELECT
    c.market_ticker, event_date,
    series_ticker || '/' || event_date || '/' || suffix || '.json' AS store_key,
    day_start_ts, day_end_ts, count(bar_ts) AS bar_count, min(bar_ts) AS first_bar_ts,
    max(bar_ts) AS last_bar_ts, coalesce(sum(volume), 0)::BIGINT AS volume
FROM contract_days c
LEFT JOIN priced_bars b
    ON b.market_ticker = c.market_ticker AND bar_ts BETWEEN day_start_ts AND day_end_ts
GROUP BY ALL
