WITH decoded AS (
    SELECT DISTINCT
        source_file, rec_no, station_id, observation_time,
        lower(regexp_replace(units, '^\s+|\s+$', '', 'g')) AS unit,
        if(scale_factor IS NULL, temperature, temperature * scale_factor + coalesce(add_offset, 0))
            AS scaled,
        if(isfinite(scaled), scaled, NULL) AS reading
    FROM sensor_readings
), sized AS (
    SELECT *, median(abs(reading)) OVER (PARTITION BY source_file) AS middle FROM decoded
)
SELECT
    source_file, rec_no, station_id, observation_time,
    CASE
        WHEN unit = 'k' OR contains(unit, 'kelvin') THEN 'kelvin'
        WHEN unit IN ('c', 'degc') OR contains(unit, 'celsius') THEN 'celsius'
        WHEN middle > 200 THEN 'kelvin'
        WHEN middle > 80 THEN 'tenths'
        ELSE 'celsius'
    END AS unit_rule,
    CASE unit_rule WHEN 'kelvin' THEN reading - 273.15 WHEN 'tenths' THEN reading / 10 ELSE reading END
        AS temp_c
FROM sized
