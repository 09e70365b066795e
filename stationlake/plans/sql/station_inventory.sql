WITH steps AS (
  SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY ghcn_id, element ORDER BY obs_date) AS step
  FROM current_values
)
SELECT ghcn_id, element, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) AS day_count, count(*) / (max(obs_date) - min(obs_date) + 1) AS completeness,
       coalesce(max(step) - 1, 0) AS longest_gap_days
FROM steps
GROUP BY ghcn_id, element
