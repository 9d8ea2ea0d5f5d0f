-- uses: weather_documents
SELECT
    file_path,
    CASE
        WHEN kind = 'ARRAY' THEN 'bootstrap'
        WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN coalesce(product, '') NOT IN ('metar', 'taf') THEN 'unknown'
        WHEN coalesce(len(records), 0) = 0 THEN 'empty'
        ELSE product
    END AS route,
    product, station,
    CASE WHEN route <> 'unreadable' THEN coalesce(len(records), 0)::INT END AS record_count
FROM weather_documents
