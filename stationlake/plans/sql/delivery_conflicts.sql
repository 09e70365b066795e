WITH conflicts AS (
  SELECT station_id, date_time, count(*) AS line_count,
         count(DISTINCT [air_temp, precip_increment, relative_humidity, wind_speed, wind_direction])
           AS variant_count,
         max(air_temp) - min(air_temp) AS temp_spread
  FROM raw_readings
  GROUP BY ALL
  HAVING variant_count > 1
)
SELECT conflicts.*, file_name, line_number
FROM conflicts JOIN last_raw_readings USING (station_id, date_time)
