SELECT
    file_path,
    if(regexp_full_match(file_name, '.+_departures_.*\.json'),
        upper(split_part(file_name, '_departures_', 1)), NULL) AS airport_code,
    try_strptime(regexp_extract(file_name, '_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S') AS loaded_at,
    coalesce(len(data), 0)::INT AS flight_count, pagination.total AS reported_total,
    pagination.offset + flight_count < pagination.total AS has_more
FROM (SELECT *, string_split(file_path, '/')[-1] AS file_name FROM departure_pages)
