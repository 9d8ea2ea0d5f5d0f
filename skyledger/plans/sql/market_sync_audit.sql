-- uses: event_documents, written_fetches
SELECT
    series_ticker, event_date, fetch_id, fetched_at, market_source, market_count,
    all_markets_finalized,
    CASE
        WHEN fetch_id < max(fetch_id) OVER (PARTITION BY series_ticker, event_date, fetched_at)
            THEN 'retried'
        WHEN NOT bool_or(is_written) OVER event THEN 'too_late'
        WHEN NOT is_written THEN 'settled'
        WHEN fetched_at = min(fetched_at) FILTER (is_written) OVER event THEN 'stored'
        ELSE 'refreshed'
    END AS outcome
FROM (SELECT *, fetch_id IN (FROM written_fetches) AS is_written FROM event_documents)
WINDOW event AS (PARTITION BY series_ticker, event_date)
