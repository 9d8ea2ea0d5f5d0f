-- uses: departures_silver_refresh
SELECT
    flight_date, hour(dep_scheduled_utc)::INT AS dep_hour_utc, airline_name, dep_iata, arr_iata,
    count(*) AS scheduled_departure_count, avg(dep_delay) AS avg_dep_delay_minutes,
    max(dep_delay) AS max_dep_delay_minutes
FROM departures_silver_refresh
GROUP BY ALL
