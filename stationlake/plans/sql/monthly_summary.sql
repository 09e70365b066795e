SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start, count(*)::INT AS day_count,
       avg(tmin) AS mean_tmin, avg(tmax) AS mean_tmax, min(tmin) AS lowest_tmin,
       max(tmax) AS highest_tmax, round(sum(precip), 9) AS total_precip,
       (count(*) FILTER (round(precip, 6) >= 1))::INT AS wet_days,
       sum(greatest(18 - middle, 0)) FILTER (middle IS NOT NULL) AS heating_degree_days,
       sum(greatest(middle - 18, 0)) FILTER (middle IS NOT NULL) AS cooling_degree_days
FROM (SELECT *, (tmin + tmax) / 2 AS middle FROM unified_days)
GROUP BY ALL
