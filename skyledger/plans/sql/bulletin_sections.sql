-- uses: bulletin_files
WITH listed AS (
    SELECT bulletin_path, unnest(['SHORT TERM', 'AVIATION']) AS section_name, lines,
        [upper(regexp_replace(l, '^\s+|\s+$', '', 'g')) FOR l IN lines] AS judged
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM bulletin_files)
), opened AS (
    SELECT *, list_position(
        [l = section_name OR starts_with(l, '.' || section_name) FOR l IN judged], true) AS opens
    FROM listed
), measured AS (
    SELECT *, coalesce(list_position(
        [regexp_matches(l, '^\.[A-Z /]') FOR l IN judged[opens + 1:]], true), len(lines)) AS extent
    FROM opened
)
SELECT bulletin_path, section_name, coalesce(
    array_to_string(lines[opens:opens + extent - 1], chr(10)).regexp_replace('^\s+|\s+$', '', 'g'),
    '') AS section_text
FROM measured
