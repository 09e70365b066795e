SELECT request_id, station_id, obs_date, tmin, tmax, precip, snow
FROM periods JOIN unified_days USING (station_id)
WHERE obs_date BETWEEN min_date AND max_date
