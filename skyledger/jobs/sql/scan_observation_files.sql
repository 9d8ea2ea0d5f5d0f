-- uses: weather_documents
SELECT
    file_path, (n - 1)::INT AS record_pos,
    if(json_type(r, '$.icaoId') = 'VARCHAR', r ->> '$.icaoId', NULL) AS icao_id,
    if(json_type(r, '$.obsTime') LIKE '%BIGINT', r ->> '$.obsTime', NULL)::BIGINT AS obs_time,
    if(json_type(r, '$.reportTime') = 'VARCHAR', r ->> '$.reportTime', NULL) AS report_time,
    try_cast((r -> '$.temp')::VARCHAR AS DOUBLE) AS temp_c,
    try_cast((r -> '$.dewp')::VARCHAR AS DOUBLE) AS dewp_c,
    if(json_type(r, '$.wdir') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, r ->> '$.wdir') AS wdir,
    if(json_type(r, '$.wspd') LIKE '%BIGINT', r ->> '$.wspd', NULL)::INT AS wspd,
    if(json_type(r, '$.fltCat') = 'VARCHAR', r ->> '$.fltCat', NULL) AS flt_cat,
    if(json_type(r, '$.rawOb') = 'VARCHAR', r ->> '$.rawOb', NULL) AS raw_ob
FROM (SELECT *, unnest(records) AS r, generate_subscripts(records, 1) AS n FROM weather_documents)
WHERE starts_with(file_path, 'raw/metar/') AND (kind = 'ARRAY' OR product = 'metar')
