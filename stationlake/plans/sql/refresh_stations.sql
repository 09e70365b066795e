SELECT * FROM ghcnd_weather WHERE ghcn_id NOT IN (SELECT ghcn_id FROM raw_days)
UNION ALL
SELECT ghcn_id, obs_date, tmin, tmax, precip, snow, received_at
FROM raw_days
QUALIFY rank() OVER (PARTITION BY ghcn_id ORDER BY received_at DESC, file_name DESC) = 1
