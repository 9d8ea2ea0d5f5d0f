-- uses: weather_documents
WITH forecasts AS (
    SELECT
        file_path, (n - 1)::INT AS record_pos, station,
        if(json_type(r, '$.issueTime') = 'VARCHAR', nullif(r ->> '$.issueTime', ''), NULL) AS issue,
        if(regexp_full_match(issue, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
            try_cast(issue AS TIMESTAMPTZ), NULL) AS issued,
        to_timestamp(
            if(json_type(r, '$.validTimeFrom') LIKE '%BIGINT', r ->> '$.validTimeFrom', NULL)::BIGINT
        ) AS starts,
        to_timestamp(
            if(json_type(r, '$.validTimeTo') LIKE '%BIGINT', r ->> '$.validTimeTo', NULL)::BIGINT
        ) AS ends,
        if(json_type(r, '$.rawTAF') = 'VARCHAR', r ->> '$.rawTAF', 'N/A') AS raw_taf
    FROM (SELECT *, unnest(records) AS r, generate_subscripts(records, 1) AS n FROM weather_documents)
    WHERE product = 'taf'
), shown AS (
    SELECT
        *,
        [strftime(timezone('UTC', t), '%Y-%m-%d %H:%MZ') FOR t IN [issued, starts, ends]] AS utc,
        [strftime(timezone('America/New_York', t), '%Y-%m-%d %I:%M %p ET')
            FOR t IN [issued, starts, ends]] AS et,
        strftime(timezone('America/Los_Angeles', issued), '%Y-%m-%d %I:%M %p PT') AS pt
    FROM forecasts
)
SELECT
    file_path, record_pos, station,
    coalesce(utc[1], issue, 'N/A') AS issue_utc, coalesce(et[1], issue, 'N/A') AS issue_et,
    coalesce(pt, issue, 'N/A') AS issue_pt,
    coalesce(utc[2], 'N/A') AS valid_from_utc, coalesce(et[2], 'N/A') AS valid_from_et,
    coalesce(utc[3], 'N/A') AS valid_to_utc, coalesce(et[3], 'N/A') AS valid_to_et,
    raw_taf
FROM shown
