SELECT * FROM synoptic_weather
