-- uses: kept_poll_records
SELECT
    station_id, record_id, poll_id, polled_at, record_ts AS issued_at,
    epoch_ms(
        if(json_type(r, '$.validTimeFrom') LIKE '%BIGINT', r ->> '$.validTimeFrom', NULL)::BIGINT * 1000
    ) AS valid_from,
    epoch_ms(
        if(json_type(r, '$.validTimeTo') LIKE '%BIGINT', r ->> '$.validTimeTo', NULL)::BIGINT * 1000
    ) AS valid_to,
    new_record_count
FROM kept_poll_records
WHERE product = 'taf'
