SELECT ghcn_id, latitude, longitude, elevation, ghcn_name,
       list(struct_pack(obs_date, tmin, tmax, precip, snow) ORDER BY obs_date) AS obs
FROM current_days LEFT JOIN ghcnd_stations USING (ghcn_id)
GROUP BY ALL
