WITH clocked AS (
  SELECT r.*, station_name, coalesce(known_zone, 'UTC') AS own_zone,
         timezone(own_zone, date_time) AS wall_clock
  FROM current_readings r
  LEFT JOIN synoptic_stations USING (station_id)
  LEFT JOIN zone_names ON known_zone = local_timezone
)
SELECT request_id, station_id, date_time,
       row_number() OVER (PARTITION BY request_id, station_id ORDER BY date_time DESC) AS recency,
       station_name, own_zone AS zone_name, wall_clock, air_temp, precip_increment,
       relative_humidity, wind_speed, wind_direction
FROM periods JOIN clocked USING (station_id)
WHERE wall_clock >= min_date AND wall_clock < max_date
