-- uses: priced_bars
SELECT
    market_ticker, date_trunc('hour', epoch_ms(bar_ts * 1000)) AS hour_ts, count(*) AS bars,
    arg_min(b.open_cents, bar_ts) AS open_cents, max(b.high_cents) AS high_cents,
    min(b.low_cents) AS low_cents, arg_max(b.close_cents, bar_ts) AS close_cents,
    coalesce(sum(b.volume), 0)::BIGINT AS volume, arg_max(b.open_interest, bar_ts) AS open_interest
FROM priced_bars b
GROUP BY ALL
