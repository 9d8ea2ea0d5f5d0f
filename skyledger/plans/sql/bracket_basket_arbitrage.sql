-- uses: contract_catalog
WITH coverage AS (
    SELECT
        station_id, event_date, bool_and(has_bracket) AS has_brackets,
        count(*) FILTER (degrees BETWEEN coalesce(low_f, -999) AND coalesce(high_f, 999)) AS brackets
    FROM contract_catalog, range(-200, 300) AS whole(degrees)
    GROUP BY station_id, event_date, degrees
), ladders AS (
    SELECT station_id, event_date, market_ticker FROM contract_catalog
    ANTI JOIN (FROM coverage WHERE NOT has_brackets OR brackets != 1) USING (station_id, event_date)
), bars AS (
    FROM candles
    QUALIFY row_number() OVER (PARTITION BY market_ticker, bar_ts ORDER BY fetched_at DESC) = 1
), moments AS (
    SELECT DISTINCT station_id, event_date, bar_ts FROM bars JOIN ladders USING (market_ticker)
), standing AS (
    SELECT m.*, m.bar_ts - b.bar_ts AS age, b.yes_bid_cents, b.yes_ask_cents
    FROM moments m JOIN ladders l USING (station_id, event_date)
    ASOF LEFT JOIN bars b ON b.market_ticker = l.market_ticker AND m.bar_ts >= b.bar_ts
), priced AS (
    SELECT *, if(age <= 3600, if(side = 'yes', yes_ask_cents, 100 - yes_bid_cents), NULL) AS price
    FROM standing, (VALUES ('yes'), ('no')) AS sides(side)
)
SELECT
    station_id, event_date, bar_ts, side, count(*)::INT AS contracts,
    sum(price)::BIGINT AS cost_cents, 100 * if(side = 'yes', 1, count(*) - 1) AS payout_cents,
    payout_cents - cost_cents AS profit_cents, max(age) AS oldest_quote_seconds
FROM priced
GROUP BY station_id, event_date, bar_ts, side
HAVING count(price) = count(*) AND profit_cents > 0
