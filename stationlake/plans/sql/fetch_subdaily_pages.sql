WITH paged AS (
  SELECT *, timezone(zone_name, date_time) AS wall_clock,
         (row_number() OVER (PARTITION BY request_id, station_id ORDER BY date_time DESC) + 999)
           // 1000 AS page
  FROM periods JOIN current_readings USING (station_id)
  WHERE date_time BETWEEN start_time AND end_time
)
SELECT request_id, station_id, page,
       list(struct_pack(date_time, wall_clock, air_temp, precip_increment, relative_humidity,
                        wind_speed, wind_direction) ORDER BY date_time DESC) AS obs
FROM paged
GROUP BY ALL
