SELECT request_id, station_id, date_time, air_temp, precip_increment, relative_humidity, wind_speed,
       wind_direction, received_at
FROM requested_readings
