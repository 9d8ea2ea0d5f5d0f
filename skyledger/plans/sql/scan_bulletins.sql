-- uses: bulletin_files, issue_times
SELECT
    bulletin_path, station_id, stored_at, issued_at,
    timezone(tz, timezone('UTC', issued_at))::DATE AS issue_date, reject_reason
FROM bulletin_files JOIN issue_times USING (bulletin_path) LEFT JOIN stations USING (station_id)
