SELECT DISTINCT ON (request_id, station_id, date_time)
       request_id, station_id, date_time, wall_clock, air_temp, precip_increment, relative_humidity,
       wind_speed, wind_direction
FROM requested_readings
WHERE received_at <= requested_at
ORDER BY received_at DESC
