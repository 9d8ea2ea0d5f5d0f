-- uses: fetched_events
SELECT
    fetch_id, fetched_at, series_ticker, event_ticker, title, event_date, market_source,
    len(contracts)::INT AS market_count,
    market_count > 0 AND market_count = len([c FOR c IN contracts IF lower(c.status) = 'finalized'])
        AS all_markets_finalized,
    winner.ticker AS winning_market_ticker,
    coalesce(nullif(winner.subtitle, ''), winner.yes_sub_title) AS winning_market_subtitle,
    is_latest
FROM (SELECT *, [c FOR c IN contracts IF lower(c.result) = 'yes'][1] AS winner FROM fetched_events)
