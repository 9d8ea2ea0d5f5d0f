-- uses: timetable
SELECT
    dep_iata, arr_iata, travel_date, count(*) AS flight_options,
    min(dep_scheduled_utc) AS first_departure, max(dep_scheduled_utc) AS last_departure,
    floor(epoch(max(wait)))::BIGINT AS longest_wait_seconds,
    (rank() OVER (PARTITION BY dep_iata, travel_date ORDER BY count(*) DESC))::INT AS route_rank
FROM (
    SELECT *, dep_scheduled_utc - lag(dep_scheduled_utc) OVER (
        PARTITION BY dep_iata, arr_iata, travel_date ORDER BY dep_scheduled_utc) AS wait
    FROM timetable)
GROUP BY dep_iata, arr_iata, travel_date
