SELECT * FROM ghcnd_weather
