WITH versions AS (
  SELECT ghcn_id, obs_date, unnest(['tmin', 'tmax', 'precip', 'snow']) AS element, received_at,
         unnest([tmin, tmax, precip, snow]) AS new_value
  FROM (SELECT DISTINCT * FROM ghcnd_weather)
)
SELECT ghcn_id, obs_date, element, received_at, lag(new_value) OVER in_order AS old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'supplied' WHEN new_value IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS change_kind
FROM versions
WINDOW in_order AS (PARTITION BY ghcn_id, obs_date, element ORDER BY received_at)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
