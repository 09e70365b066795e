WITH calendar AS (
  SELECT station_id,
         unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
  FROM unified_days GROUP BY station_id
), missing AS (
  SELECT station_id, obs_date, unnest(['tmin', 'tmax', 'precip']) AS element FROM calendar
  EXCEPT
  SELECT station_id, obs_date, element
  FROM (UNPIVOT unified_days ON tmin, tmax, precip INTO NAME element VALUE amount)
), runs AS (
  SELECT *,
         obs_date - (row_number() OVER (PARTITION BY station_id, element ORDER BY obs_date))::INT AS run
  FROM missing
)
SELECT station_id, element, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*) AS gap_days
FROM runs
GROUP BY station_id, element, run
