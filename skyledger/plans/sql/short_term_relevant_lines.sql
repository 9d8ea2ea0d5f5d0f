-- uses: bulletin_files, bulletin_sections
WITH matched AS (
    SELECT bulletin_path, section_text, [
        l FOR l IN string_split(section_text, chr(10))
        IF list_bool_or([contains(upper(l), upper(word)) FOR word IN [
            city, alias, 'BAY AREA', 'COAST', 'PENINSULA', 'MARINE LAYER', 'OFFSHORE', 'ONSHORE',
            'FOG', 'STRATUS', 'TEMPERATURE', 'WARM', 'COOL']])
    ] AS lines
    FROM bulletin_sections JOIN bulletin_files USING (bulletin_path) JOIN stations USING (station_id)
    WHERE section_name = 'SHORT TERM' AND section_text <> ''
)
SELECT
    bulletin_path, len(lines)::INT AS matched_lines,
    if(len(lines) = 0, section_text,
        array_to_string(lines, chr(10)).regexp_replace('^\s+|\s+$', '', 'g')) AS filtered_text
FROM matched
