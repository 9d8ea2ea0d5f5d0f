-- uses: climate_report_versions, climate_values
WITH best AS (
    SELECT * FROM climate_report_versions
    QUALIFY row_number() OVER (
        PARTITION BY station_id, summary_date ORDER BY issued_at DESC, version_no, page_id) = 1
), extremes AS (
    SELECT * FROM climate_values
    WHERE section_name = 'TEMPERATURE (F)'
    QUALIFY row_number() OVER (PARTITION BY page_id, label ORDER BY line_pos) = 1
)
SELECT
    station_id, summary_date, b.page_id, issued_at, is_preliminary, is_finalized,
    high.value AS max_temp_f, high.code AS max_temp_code, low.value AS min_temp_f
FROM best b
LEFT JOIN extremes high ON high.page_id = b.page_id AND high.label = 'MAXIMUM'
LEFT JOIN extremes low ON low.page_id = b.page_id AND low.label = 'MINIMUM'
