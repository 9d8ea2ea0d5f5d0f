-- uses: clean_observations, taf_incremental_ingest
SELECT
    o.station_id, o.obs_ts, o.flt_cat, f.record_id, f.issued_at,
    floor(epoch(o.obs_ts - f.issued_at))::BIGINT AS age_seconds
FROM clean_observations o
LEFT JOIN taf_incremental_ingest f
    ON f.station_id = o.station_id
    AND f.issued_at <= o.obs_ts AND f.valid_from <= o.obs_ts AND f.valid_to > o.obs_ts
QUALIFY row_number() OVER (
    PARTITION BY o.station_id, o.obs_ts ORDER BY f.issued_at DESC, f.polled_at DESC, f.record_id DESC
) = 1
