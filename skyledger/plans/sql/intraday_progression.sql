-- uses: exact_progression
SELECT
    station_id, obs_ts, local_date, hour_local, running_max_f::DOUBLE AS running_max_f,
    final_max_f::DOUBLE AS final_max_f, rise::DOUBLE AS remaining_delta_f, bucket_id
FROM exact_progression
