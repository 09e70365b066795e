-- Each station day of either series, with the roll-up's own values and the daily feed's.
SELECT station_id, obs_date, ghcn_id, d.tmin, d.tmax, d.precip, d.snow,
       r.tmin AS own_tmin, r.tmax AS own_tmax, r.precip AS own_precip
FROM rolled_days r FULL JOIN linked_days d USING (station_id, obs_date)
