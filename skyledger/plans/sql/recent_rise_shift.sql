-- uses: rise_statistics
SELECT
    a.station_id, a.hour_local, r.part IS NOT NULL AS has_recent,
    coalesce(r.mean - a.mean, 0)::DOUBLE AS avg_shift,
    coalesce(r.p25 - a.p25, 0)::DOUBLE AS p25_shift,
    coalesce(r.p50 - a.p50, 0)::DOUBLE AS median_shift,
    coalesce(r.p75 - a.p75, 0)::DOUBLE AS p75_shift
FROM rise_statistics a
LEFT JOIN rise_statistics r
    ON r.station_id = a.station_id AND r.hour_local = a.hour_local AND r.part = 'recent'
WHERE a.part = 'all'
