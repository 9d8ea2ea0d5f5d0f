-- Rounded statistics per station, hour and part: 'all', 'recent' or a bucket's number.
-- uses: exact_progression
WITH parts AS (
    SELECT station_id, hour_local, 'all' AS part, rise FROM exact_progression
    UNION ALL
    SELECT station_id, hour_local, bucket_id::VARCHAR, rise FROM exact_progression
    UNION ALL
    SELECT station_id, hour_local, 'recent', rise FROM exact_progression
    QUALIFY local_date >= max(local_date) OVER (PARTITION BY station_id) - 7
)
SELECT
    station_id, hour_local, part, count(*) AS samples,
    (((sum(rise) * 200)::BIGINT + count(*)) // (2 * count(*))) * 0.01 AS mean,
    round(quantile_cont(rise * 100::DOUBLE, 0.25)::DECIMAL(18, 2)) * 0.01 AS p25,
    round(quantile_cont(rise * 100::DOUBLE, 0.5)::DECIMAL(18, 2)) * 0.01 AS p50,
    round(quantile_cont(rise * 100::DOUBLE, 0.75)::DECIMAL(18, 2)) * 0.01 AS p75
FROM parts
GROUP BY station_id, hour_local, part
HAVING count(*) >= CASE part WHEN 'all' THEN 1 WHEN 'recent' THEN 5 ELSE 10 END
