-- uses: rise_statistics
SELECT
    station_id, hour_local, part AS period, mean::DOUBLE AS avg_remaining, p25::DOUBLE AS p25,
    p50::DOUBLE AS median, p75::DOUBLE AS p75, samples
FROM rise_statistics
WHERE part IN ('all', 'recent')
