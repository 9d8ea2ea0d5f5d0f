-- uses: clean_observations, exact_progression
WITH mornings AS (
    SELECT
        station_id, flt_cat,
        (final_max_f - round(temp_c::DECIMAL(18, 9) * 1.8 + 32, 2))::DOUBLE AS warming,
        min(hour_local) FILTER (flt_cat = 'VFR') OVER daytime AS clearing_hour
    FROM clean_observations JOIN exact_progression USING (station_id, obs_ts, local_date)
    WHERE hour_local BETWEEN 6 AND 17 AND flt_cat IS NOT NULL
    WINDOW daytime AS (PARTITION BY station_id, local_date)
    QUALIFY obs_ts = min(obs_ts) OVER daytime
)
SELECT
    station_id, clearing_hour, count(*) AS days, avg(warming) AS avg_warming_f,
    max(warming) AS max_warming_f
FROM mornings
WHERE flt_cat <> 'VFR'
GROUP BY ALL
