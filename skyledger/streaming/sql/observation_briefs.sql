-- uses: local_observations
SELECT
    file_path, rec_no, station_id, local_date AS market_date,
    'processed/current_day_market/' || local_date || '.parquet' AS lookup_key,
    strftime(obs_ts, '%Y-%m-%d %H:%MZ') AS obs_time_utc,
    strftime(timezone('America/New_York', to_timestamp(obs_time)), '%Y-%m-%d %I:%M %p ET')
        AS obs_time_et,
    strftime(timezone('America/Los_Angeles', to_timestamp(obs_time)), '%Y-%m-%d %I:%M %p PT')
        AS obs_time_pt,
    temp_f, trunc(dewp_c * 9 / 5 + 32 + 0.5)::INT AS dewp_f,
    round_even(max(temp_c) OVER so_far, 0)::INT AS high_c,
    round_even(min(temp_c) OVER so_far, 0)::INT AS low_c,
    max(temp_f) OVER so_far AS high_f, min(temp_f) OVER so_far AS low_f,
    count(temp_c) OVER so_far AS matched_count
FROM local_observations
WINDOW so_far AS (PARTITION BY station_id, local_date ORDER BY landed_at, file_path, rec_no)
