-- uses: clean_bulletin_pages, issue_times
SELECT
    page_id, c.source_key,
    CASE
        WHEN issued_at IS NULL THEN 'rejected'
        WHEN issued_at = lag(issued_at IGNORE NULLS) OVER (
            PARTITION BY c.source_key ORDER BY fetched_at, page_id) THEN 'unchanged'
        ELSE 'stored'
    END AS status,
    issued_at,
    if(status = 'stored',
        'raw/bulletin/' || c.source_key || strftime(issued_at, '/%Y-%m-%d/%Y-%m-%dT%H-%M-%SZ.txt'),
        NULL) AS stored_key,
    if(status = 'stored', bulletin_text, NULL) AS stored_text
FROM clean_bulletin_pages c JOIN issue_times USING (page_id) JOIN scraped_pages USING (page_id)
