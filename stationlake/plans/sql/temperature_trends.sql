SELECT a.ghcn_id, min(a.month_start) AS first_month, max(a.month_start) AS last_month,
       count(DISTINCT a.month_start)::INT AS month_count, count(b.month_start) AS pair_count,
       10 * median((b.mean_temp - a.mean_temp) / (year(b.month_start) - year(a.month_start)))
         AS trend_per_decade
FROM monthly_means a
LEFT JOIN monthly_means b ON b.ghcn_id = a.ghcn_id
  AND month(b.month_start) = month(a.month_start) AND b.month_start > a.month_start
GROUP BY a.ghcn_id
HAVING pair_count >= 24
