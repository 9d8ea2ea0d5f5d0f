-- uses: daily_temperature_range, sensor_minutes, climate_report_backfill
WITH highs AS (
    SELECT *, [h FOR h IN [report_high_f, sensor_high_f, climate_high_f] IF h IS NOT NULL] AS known
    FROM (SELECT station_id, local_date, high_f AS report_high_f FROM daily_temperature_range)
    FULL JOIN (SELECT station_id, local_date, max(temp_f) AS sensor_high_f FROM sensor_minutes GROUP BY ALL)
        USING (station_id, local_date)
    FULL JOIN (
        SELECT station_id, summary_date AS local_date, max_temp_f AS climate_high_f
        FROM climate_report_backfill) USING (station_id, local_date)
)
SELECT
    station_id, local_date, report_high_f, sensor_high_f, climate_high_f,
    report_high_f - climate_high_f AS report_gap_f, sensor_high_f - climate_high_f AS sensor_gap_f,
    list_max(known) - list_min(known) AS spread_f,
    CASE WHEN len(known) = 1 THEN 'single' WHEN spread_f = 0 THEN 'agree' ELSE 'differ' END AS verdict
FROM highs
WHERE len(known) > 0
