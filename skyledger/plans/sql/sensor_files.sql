-- The dated sensor CSV files of the lake.
SELECT
    file_path, timezone('UTC', modified_at) AS modified_at, body,
    segments[3] AS station_id, segments[-1] = 'final.csv' AS is_final,
    [try_cast(s AS DATE) FOR s IN segments
        IF regexp_full_match(s, '\d{4}-\d\d-\d\d') AND try_cast(s AS DATE) IS NOT NULL][1] AS day
FROM (SELECT *, string_split(file_path, '/') AS segments FROM lake_files)
WHERE file_path LIKE 'raw/sensor/%.csv' AND NOT contains(file_path, '/state/') AND day IS NOT NULL
