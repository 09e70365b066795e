SELECT station_id, station_name, latitude, longitude, elevation_ft, state_code, local_timezone,
       list(struct_pack(obs_date, tmin, tmax, precip, snow) ORDER BY obs_date DESC) AS obs
FROM unified_days LEFT JOIN synoptic_stations USING (station_id)
GROUP BY ALL
