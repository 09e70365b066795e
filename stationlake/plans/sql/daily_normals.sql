WITH spread AS (
  SELECT *, unnest(range(-7, 8)) + dayofyear(make_date(
           2001, month(obs_date), if(month(obs_date) = 2, least(day(obs_date), 28), day(obs_date))))
         AS near_day
  FROM current_days
)
SELECT ghcn_id, ((near_day + 364) % 365 + 1)::INT AS day_of_year, count(*) AS day_count,
       avg(tmin) AS normal_tmin, avg(tmax) AS normal_tmax, avg(precip) AS normal_precip,
       list(tmin ORDER BY tmin NULLS LAST)[(count(tmin) + 9) // 10] AS tmin_p10,
       list(tmax ORDER BY tmax NULLS LAST)[(9 * count(tmax) + 9) // 10] AS tmax_p90
FROM spread
GROUP BY ALL
