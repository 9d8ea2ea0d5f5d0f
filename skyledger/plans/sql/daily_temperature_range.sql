-- uses: local_observations
SELECT
    station_id, local_date,
    round_even(max(temp_c), 0)::INT AS high_c, round_even(min(temp_c), 0)::INT AS low_c,
    max(temp_f) AS high_f, min(temp_f) AS low_f, count(*) AS matched_count
FROM local_observations
WHERE temp_c IS NOT NULL
GROUP BY ALL
