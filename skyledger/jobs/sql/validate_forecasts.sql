-- uses: reply_members, reply_entries, forecast_inputs, candidate_markets
WITH offered AS (
    SELECT reply_id, contract_pos, market_ticker
    FROM reply_members JOIN candidate_markets USING (bulletin_path)
    WHERE event_date::VARCHAR = target
), faults AS (
    SELECT *, CASE
        WHEN NOT EXISTS (SELECT 1 FROM offered o WHERE o.reply_id = e.reply_id AND market_ticker = ticker)
            THEN 'unknown_ticker'
        WHEN pct IS NULL OR cents IS NULL OR pct <> cents THEN 'value_mismatch'
    END AS fault
    FROM reply_entries e
), totals AS (
    SELECT
        reply_id, arg_min(fault, entry_pos) AS fault, sum(pct) AS total,
        count(DISTINCT ticker) < count(*) AS repeats, min(pct) < 0 OR max(pct) > 100 AS strays
    FROM faults GROUP BY ALL
), unanswered AS (
    SELECT DISTINCT o.reply_id, true AS lacks_ticker
    FROM offered o ANTI JOIN reply_entries e ON e.reply_id = o.reply_id AND ticker = market_ticker
    WHERE contract_pos IS NOT NULL
)
SELECT
    reply_id, bulletin_path,
    CASE
        WHEN today IS NULL THEN 'no_input'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN target IS NULL OR estimate IS NULL OR reasoning IS NULL OR entries IS NULL
            OR json_type(doc, '$.estimated_range_f') IS DISTINCT FROM 'OBJECT' THEN 'missing_key'
        WHEN NOT list_contains(string_split(candidate_dates, ','), target) THEN 'bad_date'
        WHEN fault IS NOT NULL THEN fault
        WHEN lacks_ticker THEN 'missing_ticker'
        WHEN total IS DISTINCT FROM 100 THEN 'bad_total'
        WHEN low IS NULL OR high IS NULL THEN 'bad_range'
    END AS reject_reason,
    CASE WHEN reject_reason IS NULL THEN concat_ws(',',
        if(repeats, 'repeated_ticker', NULL), if(strays, 'percent_range', NULL),
        if(low > high, 'inverted_range', NULL)) END AS warnings
FROM reply_members
LEFT JOIN (SELECT bulletin_path, today, candidate_dates FROM forecast_inputs) USING (bulletin_path)
LEFT JOIN totals USING (reply_id)
LEFT JOIN unanswered USING (reply_id)
