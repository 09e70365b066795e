SELECT ghcn_id, obs_date, tmin, tmax, precip, snow
FROM raw_days
WHERE ghcn_id IN (SELECT ghcn_id FROM crosswalk)
