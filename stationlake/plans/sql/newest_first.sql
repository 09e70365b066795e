SELECT * FROM synoptic_weather ORDER BY date_time DESC, station_id
