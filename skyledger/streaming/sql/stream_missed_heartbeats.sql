WITH beats AS (
    SELECT DISTINCT host, timezone('UTC', sampled_at) AS last_seen FROM host_samples
), gaps AS (
    SELECT
        *, lead(last_seen) OVER (PARTITION BY host ORDER BY last_seen) AS resumed_at,
        epoch(coalesce(resumed_at, max(last_seen) OVER ()) - last_seen) AS silence
    FROM beats
)
SELECT host, last_seen, resumed_at, floor(silence)::BIGINT AS silent_seconds
FROM gaps
WHERE silence > 5400
