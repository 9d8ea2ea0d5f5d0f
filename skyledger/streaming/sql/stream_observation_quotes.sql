-- uses: local_observations
WITH first_pulls AS (
    SELECT * FROM candles
    QUALIFY row_number() OVER (PARTITION BY market_ticker, bar_ts ORDER BY fetched_at) = 1
), watched AS (
    SELECT *, series_ticker || upper(strftime(local_date, '-%y%b%d-')) AS opening
    FROM local_observations
    WHERE temp_c IS NOT NULL
), tickers AS (
    SELECT *
    FROM (SELECT DISTINCT opening FROM watched)
    JOIN (SELECT DISTINCT market_ticker FROM candles) ON starts_with(market_ticker, opening)
)
SELECT
    file_path, rec_no, market_ticker, bar_ts, station_id, temp_c,
    floor(bar_ts - epoch(landed_at))::BIGINT AS seconds_after, yes_bid_cents, yes_ask_cents
FROM watched JOIN tickers USING (opening) JOIN first_pulls USING (market_ticker)
WHERE bar_ts > epoch(landed_at) AND bar_ts <= epoch(landed_at) + 900
