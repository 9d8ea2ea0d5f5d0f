-- uses: exact_progression
WITH judged AS (
    SELECT
        p.station_id, p.local_date, p.rise,
        CASE WHEN count(h.rise) >= 10
            THEN quantile_cont(h.rise::DOUBLE, [0.25, 0.5, 0.75])::DECIMAL(18, 4)[] END AS q
    FROM exact_progression p
    LEFT JOIN exact_progression h
        ON h.station_id = p.station_id AND h.hour_local = p.hour_local
        AND h.bucket_id = p.bucket_id AND h.local_date < p.local_date
    GROUP BY p.station_id, p.obs_ts, p.local_date, p.rise
)
SELECT
    station_id, local_date, count(*) AS observed, count(q) AS scored,
    count(*) FILTER (rise < q[1]) AS below,
    count(*) FILTER (rise BETWEEN q[1] AND q[3]) AS inside,
    count(*) FILTER (rise > q[3]) AS above,
    avg(abs(rise - q[2])) AS mean_abs_error_f
FROM judged
GROUP BY ALL
