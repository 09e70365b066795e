SELECT station_id, obs_date, u.tmin, u.tmax, u.precip,
       [u.tmin, u.tmax, u.precip] IS DISTINCT FROM [d.tmin, d.tmax, d.precip] AS provisional
FROM unified_days u LEFT JOIN linked_days d USING (station_id, obs_date)
