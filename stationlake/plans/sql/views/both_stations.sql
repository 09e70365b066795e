-- The stations of both feeds side by side.
SELECT station_id, station_name, s.latitude AS latitude_synoptic, s.longitude AS longitude_synoptic,
       elevation_ft, state_code, local_timezone, ghcn_id, g.latitude AS latitude_ghcnd,
       g.longitude AS longitude_ghcnd, elevation, ghcn_name
FROM synoptic_stations s
FULL JOIN links USING (station_id)
LEFT JOIN ghcnd_stations g USING (ghcn_id)
