-- uses: contract_catalog, climate_report_backfill
WITH judged AS (
    SELECT c.*, max_temp_f AS official_high_f, has_bracket
        AND max_temp_f BETWEEN coalesce(low_f, max_temp_f) AND coalesce(high_f, max_temp_f) AS covers
    FROM contract_catalog c
    LEFT JOIN climate_report_backfill r
        ON r.station_id = c.station_id AND summary_date = event_date AND is_finalized
)
SELECT
    station_id, event_date, official_high_f, (count(*) FILTER (won))::INT AS winners,
    min(market_ticker) FILTER (won) AS winning_ticker,
    min(market_ticker) FILTER (covers) AS expected_ticker,
    CASE
        WHEN winners = 0 THEN 'unsettled' WHEN winners > 1 THEN 'several_winners'
        WHEN official_high_f IS NULL THEN 'no_report' WHEN bool_or(won AND covers) THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM judged
GROUP BY station_id, event_date, official_high_f
