-- uses: exact_progression
WITH counted AS (
    SELECT station_id, hour_local, bucket_id, floor(rise)::BIGINT AS rise_f, count(*) AS samples
    FROM exact_progression GROUP BY ALL
)
SELECT
    station_id, hour_local, bucket_id, c.rise_f, c.samples,
    (sum(other.samples) FILTER (other.rise_f >= c.rise_f))::BIGINT AS at_least,
    at_least / sum(other.samples) AS chance
FROM counted c JOIN counted other USING (station_id, hour_local, bucket_id)
GROUP BY station_id, hour_local, bucket_id, c.rise_f, c.samples
