-- uses: validate_forecasts, reply_members, scan_bulletins, forecast_inputs, candidate_markets
-- uses: price_forecasts
WITH lines AS (
    SELECT reply_id, target_event_date, string_agg(
        coalesce(label, 'N/A') || ': AI ' || yes_fair_value_cents || '¢ | Mkt '
            || coalesce(mid_cents::VARCHAR, 'N/A') || '¢',
        chr(10) ORDER BY display_pos) AS market_lines
    FROM price_forecasts GROUP BY ALL
), tickers AS (
    SELECT DISTINCT bulletin_path, event_date AS target_event_date, event_ticker FROM candidate_markets
)
SELECT
    bulletin_path, target_event_date, reply_id, model_name, station_id, issued_at, event_ticker,
    estimate AS estimated_max_temp_f, low AS range_low_f, high AS range_high_f,
    regexp_replace(reasoning, '^\s+|\s+$', '', 'g') AS physical_reasoning,
    short_term_filtered, aviation_filtered, market_lines
FROM reply_members JOIN lines USING (reply_id)
JOIN scan_bulletins USING (bulletin_path)
JOIN forecast_inputs USING (bulletin_path)
JOIN tickers USING (bulletin_path, target_event_date)
QUALIFY row_number() OVER (
    PARTITION BY bulletin_path, target_event_date ORDER BY replied_at DESC, reply_id DESC) = 1
