SELECT ghcn_id, station_id, latitude, longitude, elevation, ghcn_name
FROM links LEFT JOIN ghcnd_stations USING (ghcn_id)
