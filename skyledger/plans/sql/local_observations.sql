-- Timed observations of listed stations, with their local time.
SELECT
    s.station_id, s.series_ticker,
    o.* REPLACE (timezone('UTC', o.landed_at) AS landed_at),
    timezone('UTC', to_timestamp(obs_time)) AS obs_ts,
    timezone(s.tz, to_timestamp(obs_time)) AS obs_local,
    obs_local::DATE AS local_date,
    trunc(temp_c * 9 / 5 + 32 + 0.5)::INT AS temp_f
FROM observations o JOIN stations s ON o.icao_id = s.station_id
WHERE obs_time IS NOT NULL
