-- uses: fetched_events, written_fetches
WITH versions AS (
    SELECT
        series_ticker, event_date, (row_number() OVER in_order)::INT AS version_no, fetch_id,
        fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to,
        contracts, coalesce(lag(contracts) OVER in_order, []) AS earlier
    FROM fetched_events JOIN written_fetches USING (fetch_id)
    WINDOW in_order AS (PARTITION BY series_ticker, event_date ORDER BY fetched_at)
), sides AS (
    SELECT fetch_id, true AS is_new, unnest(contracts) AS c FROM versions
    UNION ALL
    SELECT fetch_id, false, unnest(earlier) FROM versions
), states AS (
    SELECT
        fetch_id, is_new, c.ticker, [c.status, c.result]::VARCHAR AS standing,
        [c.yes_bid_dollars, c.yes_ask_dollars, c.last_price_dollars]::VARCHAR AS prices
    FROM sides WHERE c.ticker IS NOT NULL
), compared AS (
    SELECT
        fetch_id, bool_and(is_new) AS is_added, bool_and(NOT is_new) AS is_removed,
        NOT list_has_all(list(prices) FILTER (NOT is_new), list(prices) FILTER (is_new)) AS is_repriced,
        NOT list_has_all(list(standing) FILTER (NOT is_new), list(standing) FILTER (is_new)) AS is_restated
    FROM states GROUP BY fetch_id, ticker
)
SELECT
    series_ticker, event_date, version_no, fetch_id, valid_from, valid_to,
    (count(*) FILTER (is_added))::INT AS added,
    (count(*) FILTER (is_removed))::INT AS removed,
    (count(*) FILTER (is_repriced))::INT AS repriced,
    (count(*) FILTER (is_restated))::INT AS restated
FROM versions LEFT JOIN compared USING (fetch_id)
GROUP BY ALL
