SELECT ghcn_id, obs_date, tmin, tmax, precip, snow, file_name FROM last_raw_days
