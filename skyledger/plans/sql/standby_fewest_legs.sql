-- uses: timetable
WITH RECURSIVE routes AS (
    SELECT DISTINCT dep_iata, arr_iata FROM timetable
), airports AS (
    SELECT DISTINCT unnest([dep_iata, arr_iata]) AS airport, home_iata FROM timetable
), walks (airport, legs) AS (
    SELECT DISTINCT home_iata, 0 FROM airports
    UNION
    SELECT arr_iata, legs + 1 FROM walks JOIN routes ON dep_iata = airport
    WHERE legs < (SELECT count(*) FROM airports)
), nearest AS (
    SELECT airport, min(legs) AS legs FROM walks GROUP BY ALL
)
SELECT
    a.airport, home_iata, n.legs,
    (SELECT min(dep_iata) FROM routes JOIN nearest p ON p.airport = dep_iata
     WHERE arr_iata = a.airport AND p.legs = n.legs - 1) AS previous_iata
FROM airports a LEFT JOIN nearest n USING (airport)
