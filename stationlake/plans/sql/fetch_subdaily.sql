SELECT request_id, station_id, station_name, latitude, longitude, elevation_ft, state_code,
       local_timezone,
       list(struct_pack(date_time, wall_clock, air_temp, precip_increment, relative_humidity,
                        wind_speed, wind_direction) ORDER BY date_time DESC, received_at DESC) AS obs
FROM requested_readings
LEFT JOIN (SELECT DISTINCT * EXCLUDE (received_at) FROM synoptic_meta) USING (station_id)
GROUP BY ALL
