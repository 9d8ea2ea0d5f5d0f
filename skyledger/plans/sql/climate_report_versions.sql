-- uses: climate_report_bodies
WITH found AS (
    SELECT
        page_id, station_id, tz, timezone('UTC', fetched_at) AS fetched_at, version_no, report_text,
        regexp_extract(report_text, 'CLIMATE SUMMARY FOR\s+([A-Z]+)\s+(\d\d?)\s+(\d{4})',
            ['mon', 'dd', 'yyyy']) AS s,
        regexp_extract(report_text,
            '\n\s*(\d\d?)(\d\d)\s+([AP]M)\s+[A-Z]{3}\s+[A-Z]{3}\s+([A-Z]{3})\s+(\d\d?)\s+(\d{4})',
            ['hh', 'mi', 'half', 'mon', 'dd', 'yyyy']) AS i
    FROM climate_report_bodies JOIN scraped_pages USING (page_id)
    JOIN stations ON station_id = source_key
), dated AS (
    SELECT
        *, try_strptime(concat_ws(' ', s.yyyy, s.mon, s.dd), '%Y %B %d')::DATE AS summary_date,
        try_strptime(concat_ws(' ', i.yyyy, i.mon, i.dd, i.hh, i.mi, i.half), '%Y %b %d %I %M %p')
            AS issued_local,
        timezone(tz, issued_local) - INTERVAL 1 HOUR AS hour_before
    FROM found
)
SELECT
    page_id, station_id, fetched_at, version_no, summary_date, issued_local,
    timezone('UTC',
        if(timezone(tz, hour_before) = issued_local, hour_before, timezone(tz, issued_local))
    ) AS issued_at,
    contains(upper(report_text), 'VALID TODAY AS OF 0500 PM LOCAL TIME') AS is_preliminary,
    issued_local::DATE > summary_date AS is_finalized
FROM dated
WHERE summary_date IS NOT NULL AND issued_local IS NOT NULL
