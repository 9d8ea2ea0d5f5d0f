-- uses: validate_forecasts, reply_entries, candidate_markets
WITH priced AS (
    SELECT
        reply_id, entry_pos, event_date AS target_event_date, market_ticker,
        pct AS yes_fair_value_cents, 100 - pct AS no_fair_value_cents, label, floor_strike,
        cap_strike, bid_cents, ask_cents, last_cents, mid_cents
    FROM reply_entries e
    JOIN candidate_markets c
        ON c.bulletin_path = e.bulletin_path AND event_date::VARCHAR = target AND market_ticker = ticker
    WHERE reply_id IN (SELECT reply_id FROM validate_forecasts WHERE reject_reason IS NULL)
    QUALIFY contract_pos = max(contract_pos) OVER (PARTITION BY reply_id, entry_pos)
)
SELECT *, (row_number() OVER (
    PARTITION BY reply_id ORDER BY floor_strike NULLS LAST, label NULLS LAST, entry_pos) - 1
)::INT AS display_pos
FROM priced
