SELECT ghcn_id, obs_date, tmax, count(*)::INT AS neighbor_count, median(nearby) AS neighbor_median,
       round(tmax - median(nearby), 6) AS departure
FROM highs JOIN neighbor_highs USING (ghcn_id, obs_date)
GROUP BY ghcn_id, obs_date, tmax
HAVING neighbor_count >= 3 AND abs(departure) > 10
