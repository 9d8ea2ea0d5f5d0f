-- The stored bulletins of the lake.
SELECT
    file_path AS bulletin_path, string_split(file_path, '/')[3] AS station_id,
    timezone('UTC', modified_at) AS stored_at, body
FROM lake_files
WHERE file_path LIKE 'raw/bulletin/%.txt' AND file_path NOT LIKE '%/latest.txt'
