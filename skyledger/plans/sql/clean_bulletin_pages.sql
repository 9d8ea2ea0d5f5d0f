WITH stripped AS (
    SELECT page_id, source_key, html
        .regexp_replace('\r\n?', chr(10), 'g')
        .regexp_replace('(?is)<script.*?</script\s*>', '', 'g')
        .regexp_replace('(?is)<style.*?</style\s*>', '', 'g')
        .regexp_replace('(?i)<br\s*/?>|</p\s*>', chr(10), 'g')
        .regexp_replace('<[^>]*>', '', 'g')
        .replace('&nbsp;', ' ').replace('&amp;', '&').replace('&lt;', '<').replace('&gt;', '>')
        .string_split(chr(10)).list_transform(lambda l: regexp_replace(l, '\s+$', '')) AS lines
    FROM scraped_pages
    WHERE product = 'AFD'
), opened AS (
    SELECT page_id, source_key, lines[list_position(
        [regexp_full_match(l, '\s*FXUS\d\d\s+K[A-Z]{3}\s+\d{6}') FOR l IN lines], true):] AS lines
    FROM stripped
), closed AS (
    SELECT page_id, source_key, lines[:coalesce(list_position(
        [regexp_matches(l, '^\s*Visit us at www\.') FOR l IN lines], true) - 1, -1)] AS lines
    FROM opened
), judged AS (
    SELECT
        page_id, source_key,
        array_to_string(lines, chr(10))
            .regexp_replace('\n\n\n+', repeat(chr(10), 3), 'g')
            .regexp_replace('^\s+|\s+$', '', 'g') || chr(10) AS kept,
        CASE
            WHEN lines IS NULL THEN 'no_header'
            WHEN office IS NULL OR NOT contains(kept, 'AFD' || office) THEN 'no_marker'
        END AS reject_reason
    FROM closed LEFT JOIN stations ON station_id = source_key
)
SELECT page_id, source_key, if(reject_reason IS NULL, kept, NULL) AS bulletin_text, reject_reason
FROM judged
