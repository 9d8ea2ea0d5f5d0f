-- uses: fetched_contracts, event_documents
SELECT
    station_id, contract_pos, f.event_date, f.event_ticker, f.title, winning_market_ticker,
    c.ticker AS market_ticker, c.yes_sub_title, c.strike_type, c.floor_strike, c.cap_strike,
    c.status AS market_status, c.result AS market_result
FROM fetched_contracts f JOIN stations USING (series_ticker) JOIN event_documents USING (fetch_id)
WHERE f.is_latest AND f.event_date = timezone(tz, (SELECT max(fetched_at) FROM market_events))::DATE
