-- uses: observation_briefs, published_lookups, contract_catalog, price_forecasts
WITH moments AS (
    SELECT DISTINCT station_id, event_date, lookup_at FROM published_lookups
), seen AS (
    SELECT
        file_path, rec_no, b.station_id, market_date, high_f AS day_high_f, landed_at,
        hour(obs_local) AS hour_local, (high_f >= 60)::INT + (high_f >= 70)::INT AS bucket_id,
        (SELECT max(lookup_at) FROM moments m
         WHERE m.station_id = b.station_id AND event_date = market_date AND m.lookup_at <= landed_at
        ) AS lookup_at
    FROM observation_briefs b JOIN local_observations USING (file_path, rec_no)
    WHERE high_f IS NOT NULL
), fair AS (
    SELECT market_ticker, timezone('UTC', replied_at) AS replied_at, reply_id,
           sum(yes_fair_value_cents)::BIGINT AS cents
    FROM price_forecasts JOIN forecast_replies USING (reply_id) GROUP BY ALL
), rated AS (
    SELECT
        s.*, c.market_ticker, c.high_f,
        floor(day_high_f + median::DECIMAL(12, 2) + 0.5)::INT AS expected_high_f,
        expected_high_f BETWEEN coalesce(low_f, -999) AND coalesce(c.high_f, 999) AS is_covered,
        (SELECT first(cents ORDER BY replied_at DESC, reply_id DESC) FROM fair f
         WHERE f.market_ticker = c.market_ticker AND replied_at <= landed_at) AS fair_cents,
        (SELECT first([yes_bid_cents, yes_ask_cents] ORDER BY bar_ts DESC, fetched_at DESC)
         FROM candles q WHERE q.market_ticker = c.market_ticker
            AND bar_ts BETWEEN epoch(landed_at) - 3600 AND epoch(landed_at)) AS quote
    FROM seen s LEFT JOIN published_lookups USING (station_id, lookup_at, hour_local, bucket_id)
    JOIN contract_catalog c
        ON c.station_id = s.station_id AND c.event_date = market_date AND has_bracket
)
SELECT
    file_path, rec_no, market_ticker, station_id, market_date, day_high_f, lookup_at,
    expected_high_f, fair_cents, quote[1] AS bid_cents, quote[2] AS ask_cents,
    CASE
        WHEN day_high_f > high_f THEN 'ruled_out'
        WHEN is_covered AND fair_cents > ask_cents THEN 'buy_yes'
        WHEN NOT is_covered AND fair_cents < bid_cents THEN 'buy_no'
        ELSE 'none'
    END AS signal
FROM rated
