WITH errors AS (
  SELECT station_id, ghcn_id, (d.obs_date - r.obs_date)::INT AS shift_days,
         count(r.tmax - d.tmax) AS paired_days, avg(abs(r.tmax - d.tmax)) AS shifted_error
  FROM rolled_days r JOIN linked_days d USING (station_id)
  WHERE abs(d.obs_date - r.obs_date) <= 1
  GROUP BY ALL
  HAVING paired_days >= 20
)
SELECT *, max(shifted_error) FILTER (shift_days = 0) OVER station AS same_day_error
FROM errors
WINDOW station AS (PARTITION BY station_id)
QUALIFY count(*) OVER station = 3 AND row_number() OVER (
  PARTITION BY station_id ORDER BY round(shifted_error, 6), abs(shift_days), shift_days DESC) = 1
