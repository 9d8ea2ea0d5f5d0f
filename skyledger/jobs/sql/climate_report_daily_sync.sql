-- uses: climate_report_versions
WITH runs AS (
    SELECT DISTINCT
        station_id, timezone('UTC', p.fetched_at) AS fetched_at,
        timezone(tz, p.fetched_at)::DATE - 1 AS target_date
    FROM scraped_pages p JOIN stations ON station_id = source_key
    WHERE product = 'CLI'
), picks AS (
    SELECT r.*, if(page_id IS NULL, NULL, struct_pack(page_id, issued_at, is_preliminary)) AS pick
    FROM runs r
    LEFT JOIN climate_report_versions v
        ON v.station_id = r.station_id AND v.fetched_at = r.fetched_at AND summary_date = target_date
    QUALIFY row_number() OVER (
        PARTITION BY r.station_id, r.fetched_at ORDER BY issued_at DESC, version_no, page_id) = 1
), kept AS (
    SELECT *, first_value(pick IGNORE NULLS) OVER (
        PARTITION BY station_id, target_date ORDER BY fetched_at) AS report
    FROM picks
)
SELECT
    station_id, fetched_at, target_date,
    CASE WHEN pick IS NULL THEN 'failed' WHEN pick = report THEN 'written' ELSE 'skipped' END AS status,
    report.page_id AS stored_page_id, report.issued_at, report.is_preliminary
FROM kept
