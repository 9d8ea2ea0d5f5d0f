-- uses: kept_poll_records, taf_incremental_ingest
WITH RECURSIVE forecasts AS (
    SELECT station_id, record_id, valid_from, valid_to,
           regexp_split_to_array(' ' || parts[3], '\s+') AS words
    FROM taf_incremental_ingest JOIN kept_poll_records USING (station_id, record_id, poll_id)
    WHERE json_type(r, '$.rawTAF') = 'VARCHAR' AND valid_from < valid_to
), words AS (
    SELECT station_id, record_id, unnest(words) AS word, generate_subscripts(words, 1) AS n
    FROM forecasts
), numbered AS (
    SELECT
        *, count(*) FILTER (regexp_full_match(word, 'FM\d{6}')) OVER forecast AS period,
        try_cast(regexp_extract(lag(word) OVER forecast, '^\d+$') AS DOUBLE) AS number_before
    FROM words
    WINDOW forecast AS (PARTITION BY station_id, record_id ORDER BY n)
), prevailing AS (
    SELECT *, regexp_extract_all(word, '\d+')::DOUBLE[] AS numbers FROM numbered
    QUALIFY NOT bool_or(regexp_matches(word, '^(TEMPO|BECMG|PROB)'))
        OVER (PARTITION BY station_id, record_id, period ORDER BY n)
), conditions AS (
    SELECT
        station_id, record_id, period, arg_min(word, n) AS opening,
        arg_min(CASE
            WHEN regexp_full_match(word, 'P?\d+SM') THEN numbers[1]
            WHEN regexp_full_match(word, '\d+/\d+SM') AND numbers[2] > 0
                THEN coalesce(number_before, 0) + numbers[1] / numbers[2]
        END, n) AS visibility_sm,
        100 * min(try_cast(regexp_extract(word, '^(BKN|OVC|VV)(\d{3})', 2) AS INT)) AS ceiling_ft
    FROM prevailing
    GROUP BY station_id, record_id, period
), starts AS (
    SELECT station_id, record_id, 0::BIGINT AS period, valid_from AS starts_at, valid_to
    FROM forecasts
    UNION ALL
    SELECT s.station_id, s.record_id, c.period, [
        t FOR t IN range(date_trunc('minute', starts_at), valid_to, INTERVAL 1 MINUTE)
        IF t > starts_at AND strftime(t, 'FM%d%H%M') = opening
    ][1], valid_to
    FROM starts s JOIN conditions c
        ON c.station_id = s.station_id AND c.record_id = s.record_id AND c.period = s.period + 1
)
SELECT
    station_id, record_id, starts_at,
    coalesce(lead(starts_at) OVER (forecast ORDER BY period), valid_to) AS ends_at,
    visibility_sm, ceiling_ft,
    CASE
        WHEN ceiling_ft < 500 OR visibility_sm < 1 THEN 'LIFR'
        WHEN ceiling_ft < 1000 OR visibility_sm < 3 THEN 'IFR'
        WHEN ceiling_ft <= 3000 OR visibility_sm <= 5 THEN 'MVFR'
        WHEN coalesce(ceiling_ft, visibility_sm) IS NOT NULL THEN 'VFR'
    END AS category
FROM starts JOIN conditions USING (station_id, record_id, period)
WINDOW forecast AS (PARTITION BY station_id, record_id)
QUALIFY count(starts_at) OVER forecast = count(*) OVER forecast
