WITH grouped AS (
    SELECT
        string_split(file_path, '/')[2] AS area, string_split(file_path, '/')[3] AS station_id,
        try_cast(regexp_extract(file_path, '\d{4}-\d\d-\d\d') AS DATE) AS file_date,
        count(*) AS files, sum(strlen(body))::BIGINT AS body_bytes,
        first(file_path ORDER BY modified_at DESC, file_path DESC) AS newest_path
    FROM lake_files
    GROUP BY ALL
)
SELECT *, coalesce(file_date = max(file_date) OVER (PARTITION BY area, station_id), false)
    AS is_newest_date
FROM grouped
