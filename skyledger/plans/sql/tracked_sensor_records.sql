-- The records sent under a listed station's id or alias, by minute.
-- uses: normalize_sensor_units
SELECT
    s.station_id, s.tz, n.source_file, n.rec_no, n.temp_c, r.published_at,
    to_timestamp(floor(n.observation_time / 60) * 60) AS instant
FROM normalize_sensor_units n
JOIN (SELECT DISTINCT source_file, rec_no, published_at FROM sensor_readings) r
    USING (source_file, rec_no)
JOIN (SELECT *, unnest([station_id, alias]) AS known_as FROM stations) s
    ON upper(regexp_replace(n.station_id, '^\s+|\s+$', '', 'g')) = s.known_as
WHERE n.observation_time IS NOT NULL
