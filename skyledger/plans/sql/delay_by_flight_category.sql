-- uses: flight_status_upsert, clean_observations
WITH leaving AS (
    SELECT
        station_id, dep_delay, timezone(tz, dep_scheduled_utc) - INTERVAL 1 HOUR AS hour_before,
        timezone('UTC', if(timezone(tz, hour_before) = dep_scheduled_utc,
            hour_before, timezone(tz, dep_scheduled_utc))) AS leaves_at
    FROM flight_status_upsert JOIN stations ON alias = dep_iata
    WHERE flight_status IS DISTINCT FROM 'cancelled'
)
SELECT
    l.station_id,
    coalesce(if(obs_ts >= leaves_at - INTERVAL 2 HOUR, flt_cat, NULL), 'unknown') AS category,
    count(*) AS flights, count(dep_delay) AS delays_known,
    count(*) FILTER (dep_delay >= 15) AS late_flights, avg(dep_delay) AS avg_delay_minutes
FROM leaving l
ASOF LEFT JOIN clean_observations o ON o.station_id = l.station_id AND obs_ts <= leaves_at
GROUP BY ALL
