-- uses: local_observations
SELECT station_id, obs_ts, obs_local, local_date, temp_c, dewp_c, flt_cat, raw_ob, file_path
FROM local_observations
WHERE temp_c IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, obs_ts ORDER BY file_path DESC, rec_no DESC) = 1
