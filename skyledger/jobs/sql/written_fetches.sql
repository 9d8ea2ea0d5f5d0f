-- The fetches that the daily sync writes, found one run of a series at a time.
-- uses: event_documents
WITH RECURSIVE offers AS (
    SELECT *, dense_rank() OVER (PARTITION BY series_ticker ORDER BY fetched_at) AS run_no
    FROM event_documents
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY series_ticker, fetched_at, event_date)
), runs AS (
    SELECT series_ticker, run_no,
        list({'on': event_date, 'id': fetch_id, 'done': all_markets_finalized}) AS offered
    FROM offers GROUP BY ALL
), writes (series_ticker, run_no, written) AS (
    SELECT series_ticker, run_no, offered FROM runs WHERE run_no = 1
    UNION ALL
    SELECT r.series_ticker, r.run_no, written || [
        o FOR o IN offered
        IF o.on > list_max(stored) OR (list_contains(stored, o.on) AND coalesce(o.on > settled, true))]
    FROM (
        SELECT *, [x.on FOR x IN written] AS stored, list_max([x.on FOR x IN written IF x.done]) AS settled
        FROM writes) w
    JOIN runs r ON r.series_ticker = w.series_ticker AND r.run_no = w.run_no + 1
)
SELECT DISTINCT unnest(written).id AS fetch_id FROM writes
