-- uses: scan_bulletins, fetched_events, fetched_contracts, contract_prices
WITH known AS (
    SELECT bulletin_path, event_date, fetch_id, event_ticker
    FROM scan_bulletins JOIN stations USING (station_id) JOIN fetched_events USING (series_ticker)
    WHERE event_date BETWEEN issue_date AND issue_date + 2 AND fetched_at <= stored_at
    QUALIFY row_number() OVER (
        PARTITION BY bulletin_path, event_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT
    bulletin_path, k.event_date, contract_pos, fetch_id, k.event_ticker, market_ticker,
    c.yes_sub_title AS label, c.strike_type, c.floor_strike, c.cap_strike, bid_cents, ask_cents,
    last_cents, mid_cents
FROM known k
LEFT JOIN fetched_contracts USING (fetch_id)
LEFT JOIN contract_prices USING (fetch_id, contract_pos)
