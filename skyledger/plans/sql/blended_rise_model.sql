-- uses: rise_statistics, recent_rise_shift
SELECT
    station_id, hour_local, part::INT AS bucket_id,
    ['<60', '60-69', '70+'][part::INT + 1] AS temp_bucket,
    mean::DOUBLE AS bucket_avg,
    round(mean + 0.3 * avg_shift::DECIMAL(12, 2), 2)::DOUBLE AS avg_remaining,
    round(b.p25 + 0.3 * p25_shift::DECIMAL(12, 2), 2)::DOUBLE AS p25,
    round(b.p50 + 0.3 * median_shift::DECIMAL(12, 2), 2)::DOUBLE AS median,
    round(b.p75 + 0.3 * p75_shift::DECIMAL(12, 2), 2)::DOUBLE AS p75,
    samples AS hist_samples
FROM rise_statistics b JOIN recent_rise_shift USING (station_id, hour_local)
WHERE part IN ('0', '1', '2')
