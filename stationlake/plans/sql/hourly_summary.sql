SELECT station_id, timezone('UTC', date_trunc('hour', timezone('UTC', date_time))) AS hour_start,
       count(*) AS reading_count, avg(air_temp) AS mean_temp,
       round(sum(precip_increment), 9) AS precip,
       avg(relative_humidity) AS mean_humidity, avg(wind_speed) AS mean_wind_speed,
       avg(if(wind_speed = 0, 0, -wind_speed * sin(radians(wind_direction)))) AS wind_east,
       avg(if(wind_speed = 0, 0, -wind_speed * cos(radians(wind_direction)))) AS wind_north
FROM current_readings
GROUP BY ALL
