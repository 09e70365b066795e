WITH entries AS (
  SELECT state_code, obs_date, station_id, unnest(['hottest', 'coldest', 'wettest']) AS category,
         round(unnest([tmax, tmin, precip]), 6) AS measure_value, unnest([-1, 1, -1]) AS direction
  FROM unified_days JOIN synoptic_stations USING (station_id)
  WHERE state_code IS NOT NULL
)
SELECT state_code, obs_date, category,
       (row_number() OVER (PARTITION BY state_code, obs_date, category
                           ORDER BY direction * measure_value, station_id))::INT AS place,
       station_id, measure_value
FROM entries
WHERE measure_value > 0 OR measure_value IS NOT NULL AND category <> 'wettest'
QUALIFY place <= 3
