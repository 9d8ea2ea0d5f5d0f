-- uses: departures_silver_refresh
SELECT
    dep_iata, dimension, member, count(*) AS flights,
    count(*) FILTER (flight_status = 'cancelled') AS cancelled, count(dep_delay) AS delays_known,
    avg(dep_delay) AS avg_delay_minutes, max(dep_delay) AS max_delay_minutes
FROM (
    SELECT
        *, unnest(['airline', 'destination', 'hour', 'total']) AS dimension,
        unnest([airline_name, arr_iata, strftime(dep_scheduled_utc, '%H'), 'all']) AS member
    FROM departures_silver_refresh)
GROUP BY ALL
