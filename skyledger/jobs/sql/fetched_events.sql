-- Each dated fetch with its contracts from the first source that has any.
WITH archived AS (
    SELECT event_ticker, list(h ORDER BY ticker) AS archived FROM market_history h GROUP BY ALL
), dated AS (
    SELECT *, try_strptime(
        '20' || regexp_extract(event_ticker, '-(\d\d[A-Z]{3}\d\d)$', 1), '%Y%b%d')::DATE AS event_date
    FROM market_events
)
SELECT
    fetch_id, timezone('UTC', d.fetched_at) AS fetched_at, series_ticker, event_ticker, title,
    event_date,
    CASE
        WHEN len(markets) > 0 THEN 'nested' WHEN len(payload_markets) > 0 THEN 'payload'
        WHEN archived IS NOT NULL THEN 'history' ELSE 'none'
    END AS market_source,
    CASE market_source WHEN 'nested' THEN markets WHEN 'payload' THEN payload_markets
        ELSE coalesce(archived, []) END AS contracts,
    row_number() OVER (
        PARTITION BY series_ticker, event_date ORDER BY d.fetched_at DESC, fetch_id DESC
    ) = 1 AS is_latest
FROM dated d LEFT JOIN archived USING (event_ticker)
WHERE event_date IS NOT NULL
