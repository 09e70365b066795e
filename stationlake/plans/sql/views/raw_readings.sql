-- The sound lines of the sub-daily files.
SELECT station AS station_id, date_time,
       max(number) FILTER (column_name = 'air_temp') AS air_temp,
       max(number) FILTER (column_name = 'precip_increment') AS precip_increment,
       max(number) FILTER (column_name = 'relative_humidity') AS relative_humidity,
       max(number) FILTER (column_name = 'wind_speed') AS wind_speed,
       max(number) FILTER (column_name = 'wind_direction') AS wind_direction,
       received_at, file_name, line_number
FROM raw_cells WHERE feed = 'synoptic'
GROUP BY ALL
