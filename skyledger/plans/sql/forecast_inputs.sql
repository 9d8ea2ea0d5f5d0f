-- uses: scan_bulletins, short_term_relevant_lines, aviation_station_blocks, candidate_markets
WITH offered AS (
    SELECT
        bulletin_path, array_to_string(list_sort(list(DISTINCT event_date)), ',') AS candidate_dates,
        count(contract_pos)::INT AS contract_count
    FROM candidate_markets GROUP BY bulletin_path
), judged AS (
    SELECT
        bulletin_path,
        CASE
            WHEN b.reject_reason IS NOT NULL THEN b.reject_reason
            WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
            WHEN s.filtered_text IS NULL THEN 'no_short_term'
            WHEN a.filtered_text IS NULL THEN 'no_aviation'
            WHEN candidate_dates IS NULL THEN 'no_market'
        END AS reject_reason,
        issue_date AS today, issue_date + 1 AS tomorrow, issue_date + 2 AS day_after_tomorrow,
        array_to_string([lower(strftime(issue_date + n::INT, '%A=%Y-%m-%d')) FOR n IN range(7)], ',')
            AS weekday_map,
        candidate_dates, contract_count, s.filtered_text AS short_term_filtered,
        a.filtered_text AS aviation_filtered
    FROM scan_bulletins b
    LEFT JOIN short_term_relevant_lines s USING (bulletin_path)
    LEFT JOIN aviation_station_blocks a USING (bulletin_path)
    LEFT JOIN offered USING (bulletin_path)
)
SELECT * FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT bulletin_path, reject_reason FROM judged WHERE reject_reason IS NOT NULL
