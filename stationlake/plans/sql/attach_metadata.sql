SELECT w.*, station_name, latitude, longitude, elevation_ft, state_code, local_timezone
FROM synoptic_weather w LEFT JOIN synoptic_stations USING (station_id)
