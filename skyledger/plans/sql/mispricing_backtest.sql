-- uses: contract_win_probabilities, priced_bars, contract_catalog
WITH quoted AS (
    SELECT
        p.*, bar_ts, yes_bid_cents, yes_ask_cents,
        100 * wins - yes_ask_cents * samples AS yes_edge, yes_bid_cents * samples - 100 * wins AS no_edge
    FROM contract_win_probabilities p JOIN priced_bars USING (market_ticker)
    WHERE mid IS NOT NULL AND epoch(obs_ts) - bar_ts BETWEEN 0 AND 3600
    QUALIFY bar_ts = max(bar_ts) OVER (PARTITION BY market_ticker, obs_ts)
)
SELECT
    market_ticker, obs_ts, bar_ts, if(yes_edge >= no_edge, 'yes', 'no') AS side,
    if(side = 'yes', yes_ask_cents, 100 - yes_bid_cents) AS cost_cents,
    greatest(yes_edge, no_edge) / samples AS edge_cents,
    CASE won WHEN side = 'yes' THEN 100 WHEN side = 'no' THEN 0 END - cost_cents AS profit_cents
FROM quoted JOIN contract_catalog USING (market_ticker)
WHERE greatest(yes_edge, no_edge) >= 10 * samples
