-- Each bar as it was last pulled, with its mid price.
SELECT *, (yes_bid_cents + yes_ask_cents) / 2 AS mid
FROM candles
QUALIFY row_number() OVER (PARTITION BY market_ticker, bar_ts ORDER BY fetched_at DESC) = 1
