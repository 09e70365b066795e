SELECT station_id, latitude_synoptic, longitude_synoptic, latitude_ghcnd, longitude_ghcnd,
       latitude, longitude
FROM both_stations JOIN unified_stations USING (station_id)
