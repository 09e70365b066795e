-- The current highs of located daily stations.
SELECT ghcn_id, obs_date, tmax
FROM current_days JOIN ghcnd_stations USING (ghcn_id)
WHERE tmax IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
