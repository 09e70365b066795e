-- For each daily station, the highs of the five nearest others within 50 km.
WITH chosen AS (
  SELECT * FROM distances
  WHERE from_feed = 'ghcnd' AND to_feed = 'ghcnd' AND from_id <> to_id AND km <= 50
    AND to_id IN (SELECT ghcn_id FROM highs)
  QUALIFY row_number() OVER (PARTITION BY from_id ORDER BY round(km * 1000), to_id) <= 5
)
SELECT from_id AS ghcn_id, obs_date, tmax AS nearby, km FROM chosen JOIN highs ON ghcn_id = to_id
