-- uses: taf_in_force, taf_periods
WITH pairs AS (
    SELECT
        station_id, (age_seconds // 3600)::INT AS lead_hours,
        list_position(['VFR', 'MVFR', 'IFR', 'LIFR'], flt_cat) AS observed,
        list_position(['VFR', 'MVFR', 'IFR', 'LIFR'], category) AS forecast
    FROM taf_in_force JOIN taf_periods USING (station_id, record_id)
    WHERE starts_at <= obs_ts AND obs_ts < ends_at AND observed > 0 AND forecast > 0
)
SELECT
    station_id, lead_hours, count(*) AS compared,
    count(*) FILTER (forecast = observed) AS matched,
    count(*) FILTER (forecast < observed) AS too_optimistic,
    count(*) FILTER (forecast > observed) AS too_pessimistic,
    count(*) FILTER (forecast > 1 AND observed > 1) AS low_hits,
    count(*) FILTER (forecast = 1 AND observed > 1) AS low_misses,
    count(*) FILTER (forecast > 1 AND observed = 1) AS false_alarms,
    low_hits / nullif(low_hits + low_misses + false_alarms, 0) AS threat_score
FROM pairs
GROUP BY station_id, lead_hours
