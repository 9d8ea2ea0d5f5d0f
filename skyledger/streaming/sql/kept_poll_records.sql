-- The records of either product that pass their station's high-water mark.
WITH readable AS (
    SELECT *, json_extract(doc, '$[*]') AS records
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM weather_polls)
    WHERE json_type(doc) = 'ARRAY' AND list_bool_and([json_type(r) = 'OBJECT' FOR r IN records])
), sightings AS (
    SELECT
        product, station_id, poll_id, timezone('UTC', polled_at) AS polled_at, n, r,
        [if(json_type(r, path) = 'VARCHAR', json_extract_string(r, path), '') FOR path IN
            if(product = 'metar',
                ['$.icaoId', '$.reportTime', '$.rawOb'], ['$.icaoId', '$.issueTime', '$.rawTAF'])
        ] AS parts
    FROM (SELECT *, unnest(records) AS r, generate_subscripts(records, 1) AS n FROM readable)
), timed AS (
    SELECT
        *, array_to_string(parts, '|') AS record_id,
        if(regexp_full_match(parts[2], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
            timezone('UTC', try_cast(parts[2] AS TIMESTAMPTZ)), NULL) AS record_ts
    FROM sightings
), marked AS (
    SELECT *, max(record_ts) OVER (
        PARTITION BY product, station_id ORDER BY polled_at, poll_id
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM timed
), kept AS (
    SELECT * FROM marked
    WHERE mark IS NULL OR record_ts >= mark
    QUALIFY row_number() OVER (
        PARTITION BY product, station_id, record_id ORDER BY polled_at, poll_id, n) = 1
)
SELECT *, (count(*) OVER (PARTITION BY poll_id))::INT AS new_record_count FROM kept
