WITH beats AS (
    SELECT
        host, timezone('UTC', sampled_at) AS beat_at, max(cpu_percent) AS cpu,
        max(memory_percent) AS memory, max(disk_percent) AS disk,
        coalesce(greatest(cpu, memory, disk) >= 85, false) AS warns
    FROM host_samples GROUP BY host, sampled_at
), linked AS (
    SELECT
        *, lead(beat_at) OVER in_time IS NULL AS is_last,
        lag(warns) OVER in_time AND beat_at - lag(beat_at) OVER in_time <= INTERVAL 90 MINUTE AS follows
    FROM beats
    WINDOW in_time AS (PARTITION BY host ORDER BY beat_at)
), started AS (
    SELECT *, max(if(follows, NULL, beat_at)) OVER (PARTITION BY host ORDER BY beat_at) AS started_at
    FROM linked WHERE warns
)
SELECT
    host, started_at, max(beat_at) AS ended_at, count(*) AS beats, max(cpu) AS peak_cpu,
    max(memory) AS peak_memory, max(disk) AS peak_disk, bool_or(is_last) AS ongoing
FROM started
GROUP BY ALL
