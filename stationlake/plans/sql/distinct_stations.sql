SELECT DISTINCT ghcn_id, latitude, longitude, elevation, ghcn_name FROM raw_days
