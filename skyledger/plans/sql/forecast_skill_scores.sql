-- uses: bulletin_recommendations, scan_bulletins, price_forecasts, contract_catalog
-- uses: climate_report_backfill
WITH scores AS (
    SELECT
        reply_id, sum((yes_fair_value_cents / 100 - won::INT) ** 2) AS model,
        sum((mid_cents / 100 - won::INT) ** 2) AS market
    FROM price_forecasts LEFT JOIN contract_catalog USING (market_ticker)
    GROUP BY ALL
    HAVING count(mid_cents) = count(*) AND count(won) = count(*)
)
SELECT
    model_name, (target_event_date - issue_date)::INT AS lead_days, count(*) AS forecasts,
    count(max_temp_f) AS verified, avg(abs(estimated_max_temp_f - max_temp_f)) AS mean_abs_error_f,
    count(*) FILTER (max_temp_f BETWEEN range_low_f AND range_high_f) AS range_hits,
    count(model) AS scored, avg(model) AS model_brier, avg(market) AS market_brier
FROM bulletin_recommendations r
JOIN scan_bulletins USING (bulletin_path)
LEFT JOIN scores USING (reply_id)
LEFT JOIN climate_report_backfill c
    ON c.station_id = r.station_id AND summary_date = target_event_date AND is_finalized
GROUP BY ALL
