WITH emptied AS (
    SELECT page_id, html
        .regexp_replace('\r\n?', chr(10), 'g')
        .regexp_replace('(?is)(<script[^>]*>).*?(</script\s*>)', '\1\2', 'g')
        .regexp_replace('(?is)(<style[^>]*>).*?(</style\s*>)', '\1\2', 'g') AS page
    FROM scraped_pages
    WHERE product = 'CLI'
), scoped AS (
    SELECT
        page_id, coalesce(regexp_matches(page, '(?is)<pre\b[^>]*>.*?</pre\s*>'), false) AS has_pre,
        if(has_pre, regexp_extract(page, '(?is)<pre\b[^>]*>(.*?)</pre\s*>', 1), page) AS markup
    FROM emptied
), joined AS (
    SELECT *, array_to_string([
        run.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&nbsp;', chr(160)).replace('&amp;', '&')
        FOR run IN regexp_split_to_array(markup, '<[^>]*>') IF run <> ''
    ], chr(10)) AS runs
    FROM scoped
)
SELECT page_id, has_pre, regexp_replace(
    if(has_pre, runs, regexp_replace(runs, '(?m)[ \t\f\v]+$', '', 'g')), '^\s+|\s+$', '', 'g'
) || chr(10) AS report_text
FROM joined
