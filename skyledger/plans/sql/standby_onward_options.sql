-- uses: timetable
SELECT
    f.dep_iata, f.arr_iata, f.dep_scheduled_utc, f.arrives_at, count(n.dep_iata) AS onward_options,
    min(n.dep_scheduled_utc) AS first_onward
FROM timetable f
LEFT JOIN timetable n ON n.dep_iata = f.arr_iata AND n.arr_iata <> f.dep_iata
    AND n.dep_scheduled_utc
        BETWEEN f.arrives_at + INTERVAL 45 MINUTE AND f.arrives_at + INTERVAL 240 MINUTE
WHERE f.arrives_at IS NOT NULL
GROUP BY ALL
