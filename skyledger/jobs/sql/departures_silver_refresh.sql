WITH listed AS (
    SELECT file_path, (generate_subscripts(data, 1) - 1)::INT AS flight_pos, unnest(data) AS f
    FROM departure_pages
), timed AS (
    SELECT *, f.departure AS d, f.arrival AS a, [
        if(regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
            timezone('UTC', try_cast(t AS TIMESTAMPTZ)), NULL)
        FOR t IN [
            f.departure.scheduled, f.departure.estimated, f.departure.actual,
            f.arrival.scheduled, f.arrival.estimated, f.arrival.actual]] AS times
    FROM listed
)
SELECT
    file_path, flight_pos, f.flight_date, f.flight_status,
    d.airport AS dep_airport, d.timezone AS dep_timezone, d.iata AS dep_iata, d.icao AS dep_icao,
    d.terminal AS dep_terminal, d.gate AS dep_gate, d.delay AS dep_delay,
    times[1] AS dep_scheduled_utc, times[2] AS dep_estimated_utc, times[3] AS dep_actual_utc,
    a.airport AS arr_airport, a.timezone AS arr_timezone, a.iata AS arr_iata, a.icao AS arr_icao,
    a.terminal AS arr_terminal, a.gate AS arr_gate, a.delay AS arr_delay,
    times[4] AS arr_scheduled_utc, times[5] AS arr_estimated_utc, times[6] AS arr_actual_utc,
    f.airline.name AS airline_name, f.airline.iata AS airline_iata, f.airline.icao AS airline_icao,
    f.flight.number AS flight_number, f.flight.iata AS flight_iata, f.flight.icao AS flight_icao,
    f.aircraft.registration AS aircraft_registration, f.aircraft.iata AS aircraft_iata,
    f.aircraft.icao AS aircraft_icao, f.aircraft.icao24 AS aircraft_icao24
FROM timed
