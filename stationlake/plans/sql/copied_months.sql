WITH months AS (
  SELECT ghcn_id, date_trunc('month', obs_date)::DATE AS month_start, count(*)::INT AS day_count,
         list((day(obs_date), tmin, tmax) ORDER BY obs_date) AS content
  FROM current_days WHERE tmin IS NOT NULL AND tmax IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 20
)
SELECT ghcn_id, month_start, day_count, count(*) OVER (PARTITION BY content) AS group_size,
       first(ghcn_id) OVER same AS first_ghcn_id, first(month_start) OVER same AS first_month
FROM months
WINDOW same AS (PARTITION BY content ORDER BY month_start, ghcn_id)
QUALIFY group_size > 1
