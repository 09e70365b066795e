SELECT station_id, date_time, local_timezone, timezone(known_zone, date_time) AS wall_clock
FROM synoptic_weather
JOIN synoptic_stations USING (station_id)
JOIN zone_names ON known_zone = local_timezone
