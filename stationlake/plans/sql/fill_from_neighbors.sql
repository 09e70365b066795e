WITH missing AS (
  SELECT ghcn_id,
         unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
  FROM highs GROUP BY ghcn_id
  EXCEPT
  SELECT ghcn_id, obs_date FROM highs
)
SELECT ghcn_id, obs_date, count(nearby)::INT AS neighbor_count,
       weighted_avg(nearby, 1 / greatest(km, 0.1) ** 2) AS estimated_tmax
FROM missing LEFT JOIN neighbor_highs USING (ghcn_id, obs_date)
GROUP BY ALL
