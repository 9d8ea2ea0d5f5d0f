-- uses: exact_progression, contract_catalog
WITH states AS (
    SELECT * FROM exact_progression
    QUALIFY obs_ts = max(obs_ts) OVER (PARTITION BY station_id, local_date, hour_local)
), outcomes AS (
    SELECT s.*, floor(s.running_max_f + h.rise + 0.5) AS final_high
    FROM states s JOIN exact_progression h USING (station_id, hour_local, bucket_id)
    WHERE h.local_date < s.local_date
)
SELECT
    market_ticker, obs_ts, o.station_id, hour_local, running_max_f::DOUBLE AS running_max_f,
    count(*) AS samples,
    count(*) FILTER (final_high BETWEEN coalesce(low_f, final_high) AND coalesce(high_f, final_high))
        AS wins,
    wins / samples AS probability
FROM outcomes o
JOIN contract_catalog c ON c.station_id = o.station_id AND event_date = local_date AND has_bracket
GROUP BY market_ticker, obs_ts, o.station_id, hour_local, o.running_max_f
HAVING samples >= 10
