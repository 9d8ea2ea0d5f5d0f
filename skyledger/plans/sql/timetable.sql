-- The real departures, none of whose sightings is cancelled, with the busiest airport.
-- uses: departures_silver_refresh
WITH flown AS (
    SELECT
        dep_iata, arr_iata, dep_scheduled_utc, dep_scheduled_utc::DATE AS travel_date,
        min(arr_scheduled_utc) AS arrives_at
    FROM departures_silver_refresh
    WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL AND dep_scheduled_utc IS NOT NULL
    GROUP BY ALL
    HAVING count(*) FILTER (flight_status = 'cancelled') = 0
)
SELECT *, (SELECT dep_iata FROM flown GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS home_iata
FROM flown
