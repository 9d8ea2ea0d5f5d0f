-- uses: departures_bronze_load, departures_silver_refresh
SELECT
    flight_icao, dep_iata, dep_scheduled_utc, flight_status, airline_name, arr_iata, dep_delay,
    dep_actual_utc, file_path, count(*) OVER flight AS sightings
FROM departures_silver_refresh JOIN departures_bronze_load USING (file_path)
WHERE flight_icao IS NOT NULL AND dep_iata IS NOT NULL AND dep_scheduled_utc IS NOT NULL
WINDOW flight AS (PARTITION BY flight_icao, dep_iata, dep_scheduled_utc)
QUALIFY row_number() OVER (
    flight ORDER BY loaded_at DESC NULLS LAST, file_path DESC, flight_pos DESC) = 1
