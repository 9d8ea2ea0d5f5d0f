-- uses: published_lookups
FROM published_lookups
WHERE lookup_at = (
    SELECT time_bucket(INTERVAL 6 HOUR, timezone('UTC', max(landed_at))) FROM observations)
