-- uses: contract_days, priced_bars
WITH winners AS (
    SELECT * FROM contract_days WHERE won
    QUALIFY count(*) OVER (PARTITION BY station_id, event_date) = 1
), asks AS (
    SELECT *, max(yes_ask_cents) OVER (PARTITION BY market_ticker ORDER BY bar_ts DESC) AS from_here
    FROM priced_bars WHERE yes_ask_cents IS NOT NULL
), decays AS (
    SELECT
        market_ticker, max(yes_ask_cents) AS peak_ask_cents,
        min(bar_ts) FILTER (from_here <= 5) AS worthless_ts
    FROM asks GROUP BY ALL
)
SELECT
    l.market_ticker, station_id, event_date,
    CASE WHEN l.high_f < w.low_f THEN 'below' WHEN l.low_f > w.high_f THEN 'above' ELSE 'other' END
        AS side,
    peak_ask_cents, worthless_ts, worthless_ts - l.day_start_ts AS worthless_seconds
FROM contract_days l
JOIN winners w USING (station_id, event_date)
LEFT JOIN decays d ON d.market_ticker = l.market_ticker
WHERE NOT l.won
