SELECT station_id, max(date_time) AS last_time,
       arg_max(air_temp, date_time) AS air_temp,
       max(date_time) FILTER (air_temp IS NOT NULL) AS temp_time,
       arg_max(relative_humidity, date_time) AS relative_humidity,
       max(date_time) FILTER (relative_humidity IS NOT NULL) AS humidity_time,
       arg_max(wind_speed, date_time) AS wind_speed,
       max(date_time) FILTER (wind_speed IS NOT NULL) AS wind_time
FROM current_readings
GROUP BY station_id
