-- Every stored reading that a request selects.
SELECT *, timezone(zone_name, date_time) AS wall_clock
FROM periods JOIN synoptic_weather USING (station_id)
WHERE date_time BETWEEN start_time AND end_time
