-- The latest-received version of each day.
SELECT * FROM ghcnd_weather
QUALIFY row_number() OVER (PARTITION BY ghcn_id, obs_date ORDER BY received_at DESC) = 1
