SELECT request_id, station_id, station_name, latitude, longitude, elevation_ft, state_code,
       local_timezone,
       list(struct_pack(obs_date, tmin, tmax, precip, snow, ghcn_id, elevation, ghcn_name)
            ORDER BY obs_date DESC) AS obs
FROM periods JOIN unified_days USING (station_id) LEFT JOIN unified_stations USING (station_id)
WHERE obs_date BETWEEN min_date AND max_date
GROUP BY ALL
