SELECT ghcn_id, latitude, longitude, elevation, ghcn_name,
       list(struct_pack(obs_date, tmin, tmax, precip, snow) ORDER BY file_name, line_number) AS obs
FROM raw_days
GROUP BY ALL
