-- The weather files of the lake with their JSON, which is null where it is not valid.
WITH parsed AS (
    SELECT file_path, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM lake_files
    WHERE regexp_matches(file_path, '^raw/(metar|taf)/') AND ends_with(file_path, '.json')
)
SELECT
    *, json_type(doc) AS kind,
    CASE WHEN json_type(doc, '$.product') = 'VARCHAR' THEN lower(doc ->> '$.product') END AS product,
    CASE WHEN json_type(doc, '$.station') = 'VARCHAR' THEN doc ->> '$.station' END AS station,
    json_extract(CASE WHEN kind = 'ARRAY' THEN doc ELSE doc -> '$.records' END, '$[*]') AS records
FROM parsed
