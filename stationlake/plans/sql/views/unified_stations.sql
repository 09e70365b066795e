-- The stations of both feeds with one pair of coordinates.
SELECT station_id, station_name, least(latitude_synoptic, latitude_ghcnd) AS latitude,
       least(longitude_synoptic, longitude_ghcnd) AS longitude, elevation_ft, state_code,
       local_timezone, ghcn_id, elevation, ghcn_name
FROM both_stations
