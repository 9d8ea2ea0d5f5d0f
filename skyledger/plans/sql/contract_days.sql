-- The catalog with the epoch bounds of each contract's local event day.
-- uses: contract_catalog
SELECT
    c.*, tz, epoch(timezone(tz, event_date::TIMESTAMP))::BIGINT AS day_start_ts,
    epoch(timezone(tz, event_date + TIME '23:59:59'))::BIGINT AS day_end_ts
FROM contract_catalog c JOIN stations USING (station_id)
