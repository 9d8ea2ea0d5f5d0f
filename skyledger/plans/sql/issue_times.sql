-- The issue time of every stored bulletin and every cleaned page.
-- uses: bulletin_files, clean_bulletin_pages
WITH texts AS (
    SELECT bulletin_path, body FROM bulletin_files
    UNION ALL BY NAME
    SELECT page_id, bulletin_text AS body FROM clean_bulletin_pages
), worded AS (
    SELECT bulletin_path, page_id, regexp_extract_all([
        l FOR l IN string_split(upper(body), chr(10)) IF regexp_full_match(
            l, '\s*\d{1,4}\s+[AP]M\s+[A-Z]{2,4}\s+[A-Z]{3}\s+[A-Z]{3}\s+\d{1,2}\s+\d{4}\s*')
    ][1], '\S+') AS w
    FROM texts
), clocked AS (
    SELECT
        *,
        CASE
            WHEN w[3] IN ('PST', 'PDT') THEN 'America/Los_Angeles'
            WHEN w[3] IN ('MST', 'MDT') THEN 'America/Denver'
            WHEN w[3] IN ('CST', 'CDT') THEN 'America/Chicago'
            WHEN w[3] IN ('EST', 'EDT') THEN 'America/New_York'
            WHEN w[3] IN ('UTC', 'GMT') THEN 'UTC'
        END AS tz,
        w[1]::INT // 100 AS hours, w[1]::INT % 100 AS mins,
        CASE WHEN hours <= 12 AND mins <= 59 THEN
            try_strptime(w[7] || ' ' || w[5] || ' ' || w[6], '%Y %b %d')
            + to_minutes((hours % 12 + if(w[2] = 'PM', 12, 0)) * 60 + mins)
        END AS wall,
        timezone(tz, wall) - INTERVAL 1 HOUR AS hour_before
    FROM worded
)
SELECT
    bulletin_path, page_id,
    timezone('UTC', if(timezone(tz, hour_before) = wall, hour_before, timezone(tz, wall))) AS issued_at,
    CASE WHEN w IS NULL THEN 'no_time' WHEN issued_at IS NULL THEN 'bad_time' END AS reject_reason
FROM clocked
