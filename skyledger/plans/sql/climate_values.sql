-- uses: climate_sections
WITH listed AS (
    SELECT page_id, section_name, [
        regexp_split_to_array(regexp_replace(l, '^\s+|\s+$', '', 'g'), '[ \t]*\t[ \t]*|  +')
        FOR l IN string_split(section_text, chr(10)) IF regexp_matches(l, '\S')] AS lines
    FROM climate_sections
), clocked AS (
    SELECT
        *, regexp_extract(upper(fields[-1]), '^(0?[1-9]|1[0-2]):?([0-5]\d) ([AP]M)$',
            ['hh', 'mi', 'half']) AS c,
        if(len(fields) > 1,
            strftime(try_strptime(concat_ws(' ', c['hh'], c['mi'], c['half']), '%I %M %p'), '%H:%M'),
            NULL) AS clock_time,
        upper(if(clock_time IS NULL, fields, fields[:-2])[2]) AS token
    FROM (
        SELECT page_id, section_name, unnest(lines) AS fields, generate_subscripts(lines, 1) AS n
        FROM listed)
)
SELECT
    page_id, section_name, (n - 1)::INT AS line_pos, fields[1] AS label,
    if(regexp_full_match(token, '-?\d+(\.\d+)?R?'), rtrim(token, 'R'), NULL)::DOUBLE AS value,
    CASE
        WHEN regexp_full_match(token, '-?\d+(\.\d+)?R') THEN 'R'
        WHEN NOT regexp_full_match(token, '-?\d+(\.\d+)?') THEN token
    END AS code,
    clock_time
FROM clocked
