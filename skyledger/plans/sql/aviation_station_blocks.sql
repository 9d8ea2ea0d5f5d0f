-- uses: bulletin_files, bulletin_sections
WITH aviation AS (
    SELECT bulletin_path, station_id, alias, section_text, string_split(section_text, chr(10)) AS ls
    FROM bulletin_sections JOIN bulletin_files USING (bulletin_path) JOIN stations USING (station_id)
    WHERE section_name = 'AVIATION' AND section_text <> ''
), lines AS (
    SELECT
        *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS bare,
        starts_with(upper(bare), 'VICINITY OF ' || alias) OR (
            regexp_full_match(bare, '[A-Za-z0-9 /.-]+\.\.\.')
            AND (contains(upper(bare), alias) OR bare = upper(bare))) AS is_header,
        sum(is_header::INT) OVER (PARTITION BY bulletin_path ORDER BY n) AS block_no
    FROM (
        SELECT bulletin_path, station_id, alias, unnest(ls) AS line, generate_subscripts(ls, 1) AS n
        FROM aviation)
), blocks AS (
    SELECT
        bulletin_path, block_no,
        string_agg(if(is_header OR bare = '', bare, line), chr(10) ORDER BY n)
            .regexp_replace('\s+$', '') AS block
    FROM lines
    WHERE block_no > 0
    GROUP BY bulletin_path, station_id, alias, block_no
    HAVING bool_or(is_header AND contains(upper(line), alias)) OR contains(upper(block), station_id)
        OR contains(upper(block), alias || ' BRIDGE APPROACH')
        OR contains(upper(block), 'VICINITY OF ' || alias)
), by_blocks AS (
    SELECT bulletin_path, string_agg(block, repeat(chr(10), 2) ORDER BY block_no) AS kept_blocks
    FROM blocks GROUP BY ALL
), by_lines AS (
    SELECT
        bulletin_path,
        string_agg(line, chr(10) ORDER BY n).regexp_replace('^\s+|\s+$', '', 'g') AS kept_lines
    FROM lines
    WHERE contains(upper(line), alias) OR contains(upper(line), 'BRIDGE APPROACH')
    GROUP BY bulletin_path
)
SELECT
    bulletin_path,
    CASE WHEN kept_blocks IS NOT NULL THEN 'blocks' WHEN kept_lines IS NOT NULL THEN 'lines'
        ELSE 'whole' END AS method,
    coalesce(kept_blocks, kept_lines, section_text) AS filtered_text
FROM aviation LEFT JOIN by_blocks USING (bulletin_path) LEFT JOIN by_lines USING (bulletin_path)
