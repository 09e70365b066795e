WITH checked AS (
  SELECT ghcn_id, obs_date, element, amount, element IN ('tmin', 'tmax') AS is_temperature,
         if(is_temperature, amount BETWEEN -89 AND 57, amount >= 0) AS in_range
  FROM current_values
)
SELECT ghcn_id, obs_date, element, 'range' AS check_name, amount AS flagged_value
FROM checked WHERE NOT in_range
UNION ALL
SELECT ghcn_id, obs_date, unnest(['tmin', 'tmax']), 'inverted', unnest([tmin, tmax])
FROM current_days WHERE tmin > tmax
UNION ALL
SELECT ghcn_id, obs_date, element, 'outlier', amount
FROM checked WHERE is_temperature AND in_range
WINDOW season AS (PARTITION BY ghcn_id, element, month(obs_date))
QUALIFY count(*) OVER season >= 30 AND min(amount) OVER season < max(amount) OVER season
    AND abs(amount - avg(amount) OVER season) > 4 * stddev_samp(amount) OVER season
