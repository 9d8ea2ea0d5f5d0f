-- uses: event_documents, written_fetches
WITH kept AS (
    SELECT arg_max(fetch_id, fetched_at) AS fetch_id, count(*)::INT AS times_written
    FROM event_documents JOIN written_fetches USING (fetch_id)
    GROUP BY series_ticker, event_date
)
SELECT
    series_ticker, event_date, fetch_id, event_ticker, market_count, all_markets_finalized,
    winning_market_ticker, times_written,
    coalesce(
        event_date > max(event_date) FILTER (all_markets_finalized) OVER (PARTITION BY series_ticker),
        true) AS in_frontier
FROM kept JOIN event_documents USING (fetch_id)
