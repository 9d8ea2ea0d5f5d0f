-- uses: kept_poll_records
SELECT
    station_id, record_id, poll_id, polled_at, record_ts AS report_ts,
    if(json_type(r, '$.obsTime') LIKE '%BIGINT', r ->> '$.obsTime', NULL)::BIGINT AS obs_time,
    try_cast((r -> '$.temp')::VARCHAR AS DOUBLE) AS temp_c,
    new_record_count
FROM kept_poll_records
WHERE product = 'metar'
