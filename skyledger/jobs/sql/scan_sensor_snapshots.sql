-- uses: sensor_files
WITH listed AS (
    SELECT * EXCLUDE (body), [l FOR l IN regexp_split_to_array(body, '\r?\n')[2:] IF l <> ''] AS lines
    FROM sensor_files
), cut AS (
    SELECT *, [regexp_replace(f, '^\s+|\s+$', '', 'g') FOR f IN string_split(line, ',')] AS fields
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM listed)
)
SELECT
    file_path, (n - 1)::INT AS line_pos, station_id, day, is_final, nullif(fields[1], '') AS valid,
    if(regexp_full_match(fields[1], '\d\d?/\d\d?/\d{4} \d\d?:\d\d?'),
        try_strptime(fields[1], '%m/%d/%Y %H:%M'), NULL) AS valid_local,
    if(regexp_full_match(fields[2], '-?\d+(\.\d+)?'),
        try_cast(trunc(try_cast(fields[2] AS DOUBLE)) AS INT), NULL) AS temp_f
FROM cut
