-- uses: contract_catalog, local_observations, priced_bars
WITH dead AS (
    SELECT market_ticker, c.station_id, event_date, won, min(landed_at) AS dead_at
    FROM contract_catalog c
    JOIN local_observations o
        ON o.station_id = c.station_id AND local_date = event_date AND temp_f > high_f
    GROUP BY ALL
)
SELECT
    d.market_ticker, station_id, event_date, dead_at, count(bar_ts) AS stale_bars,
    max(yes_bid_cents) AS max_bid_cents, max(bar_ts) AS last_stale_ts, won
FROM dead d
LEFT JOIN priced_bars b
    ON b.market_ticker = d.market_ticker AND bar_ts > epoch(dead_at) AND yes_bid_cents > 0
GROUP BY ALL
