-- uses: timetable
WITH RECURSIVE journeys (travel_date, airport, home_iata, arrives_at, legs) AS (
    SELECT travel_date, arr_iata, home_iata, arrives_at, 1
    FROM timetable WHERE dep_iata = home_iata AND arrives_at IS NOT NULL
    UNION
    SELECT t.travel_date, t.arr_iata, t.home_iata, t.arrives_at, legs + 1
    FROM journeys j JOIN timetable t ON t.travel_date = j.travel_date AND t.dep_iata = j.airport
    WHERE t.dep_scheduled_utc >= j.arrives_at + INTERVAL 45 MINUTE AND t.arrives_at IS NOT NULL
        AND legs < (SELECT max(n) FROM (SELECT count(*) AS n FROM timetable GROUP BY travel_date))
)
SELECT travel_date, airport, home_iata, arrives_at AS earliest_arrival, legs
FROM journeys
WHERE airport <> home_iata
QUALIFY row_number() OVER (PARTITION BY travel_date, airport ORDER BY arrives_at, legs) = 1
