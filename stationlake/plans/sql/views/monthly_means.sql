-- The mean temperature of each station month with at least 20 plausible days.
SELECT ghcn_id, date_trunc('month', obs_date)::DATE AS month_start,
       avg((tmin + tmax) / 2) AS mean_temp
FROM current_days
WHERE tmin BETWEEN -89 AND 57 AND tmax BETWEEN -89 AND 57
GROUP BY ALL
HAVING count(*) >= 20
