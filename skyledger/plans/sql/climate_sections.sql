-- uses: climate_report_bodies, climate_report_versions
WITH listed AS (
    SELECT page_id, string_split(report_text, chr(10)) AS lines, [
        'TEMPERATURE (F)', 'PRECIPITATION (IN)', 'SNOWFALL (IN)', 'DEGREE DAYS', 'WIND (MPH)',
        'SKY COVER', 'WEATHER CONDITIONS', 'RELATIVE HUMIDITY (PERCENT)', 'NORMALS',
        'SUNRISE AND SUNSET'] AS names
    FROM climate_report_bodies SEMI JOIN climate_report_versions USING (page_id)
), opened AS (
    SELECT *, lines[list_position(lines, section_name) + 1:] AS rest
    FROM (SELECT *, unnest(names) AS section_name FROM listed)
), closed AS (
    SELECT *, rest[:coalesce(list_position(
        [list_contains(names, l) OR starts_with(l, '$$') FOR l IN rest], true) - 1, -1)] AS kept
    FROM opened
)
SELECT page_id, section_name,
    coalesce(array_to_string(kept, chr(10)).regexp_replace('^\s+|\s+$', '', 'g'), '') AS section_text
FROM closed
