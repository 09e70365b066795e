WITH thresholds AS (
  SELECT ghcn_id, list(tmax ORDER BY tmax NULLS LAST)[(9 * count(tmax) + 9) // 10] AS threshold
  FROM current_days GROUP BY ghcn_id HAVING count(tmax) >= 365
), hot AS (
  SELECT *, obs_date - (row_number() OVER (PARTITION BY ghcn_id ORDER BY obs_date))::INT AS run
  FROM current_days JOIN thresholds USING (ghcn_id) WHERE tmax > threshold
)
SELECT ghcn_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS day_count,
       threshold, max(tmax) AS peak_tmax, first(obs_date ORDER BY tmax DESC, obs_date) AS peak_date,
       round(sum(tmax - threshold), 9) AS excess
FROM hot
GROUP BY ghcn_id, threshold, run
HAVING count(*) >= 3
