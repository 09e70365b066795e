SELECT ghcn_id, obs_date, tmin, tmax, precip FROM ghcnd_weather
