-- uses: fetched_contracts
WITH exact AS (
    SELECT *, [
        try_cast(nullif(regexp_extract(d, '^\s*(-?\d+(\.\d+)?)\s*$', 1), '') AS DECIMAL(28, 18)) * 100
        FOR d IN [c.yes_bid_dollars, c.yes_ask_dollars, c.last_price_dollars]] AS amounts
    FROM fetched_contracts
), whole AS (
    SELECT *, [if(a - floor(a) = 0.5, 2 * round(a * 0.5), round(a))::INT FOR a IN amounts] AS cents
    FROM exact
)
SELECT
    fetch_id, contract_pos, series_ticker, event_date, is_latest, c.ticker AS market_ticker,
    cents[1] AS bid_cents, cents[2] AS ask_cents, cents[3] AS last_cents,
    coalesce(round_even((cents[1] + cents[2]) / 2, 0)::INT, cents[3]) AS mid_cents
FROM whole
