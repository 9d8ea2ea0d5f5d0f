-- uses: contract_days, priced_bars
WITH hours AS (
    SELECT *, unnest(range(day_start_ts, day_end_ts, 3600)) AS hour_epoch FROM contract_days
)
SELECT
    h.market_ticker, epoch_ms(hour_epoch * 1000) AS hour_ts, station_id, event_date,
    hour(timezone(tz, to_timestamp(hour_epoch)))::INT AS hour_local, mid AS mid_cents,
    hour_epoch - bar_ts AS quote_age_seconds,
    sum(mid) OVER (PARTITION BY station_id, event_date, hour_epoch) AS total_mid_cents,
    mid / nullif(total_mid_cents, 0) AS implied_probability
FROM hours h
ASOF JOIN (SELECT * FROM priced_bars WHERE mid IS NOT NULL) b
    ON b.market_ticker = h.market_ticker AND b.bar_ts <= h.hour_epoch
