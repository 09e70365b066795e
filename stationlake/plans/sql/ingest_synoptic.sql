WITH nested AS (
  SELECT file_name,
         list(struct_pack(date_time, air_temp, precip_increment, relative_humidity, wind_speed,
                          wind_direction) ORDER BY line_number) AS obs
  FROM raw_readings GROUP BY file_name
)
SELECT * EXCLUDE (received_at, obs), coalesce(obs, []) AS obs
FROM raw_stations LEFT JOIN nested USING (file_name)
