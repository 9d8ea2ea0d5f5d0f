WITH names AS (
    SELECT DISTINCT
        page_id, source_key, fetched_at,
        unnest(regexp_extract_all(html, 'href="(\d{8}_\d{4}\.gz)"', 1)) AS file_name
    FROM scraped_pages
    WHERE product = 'INDEX'
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY page_id ORDER BY file_name DESC))::INT AS listed_rank
    FROM names
)
SELECT page_id, file_name, source_key, listed_rank
FROM ranked
WHERE listed_rank <= 12 AND EXISTS (
    SELECT 1 FROM sensor_readings
    WHERE source_file = source_key || '/' || file_name AND published_at <= fetched_at)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY listed_rank) <= 2
