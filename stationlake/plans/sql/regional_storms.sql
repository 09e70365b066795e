WITH RECURSIVE heavy AS (
  SELECT ghcn_id, obs_date, precip, row_number() OVER (ORDER BY obs_date, ghcn_id) AS node
  FROM current_days WHERE precip >= 25
), edges AS (
  SELECT a.node AS a, b.node AS b
  FROM distances JOIN heavy a ON a.ghcn_id = from_id JOIN heavy b ON b.ghcn_id = to_id
  WHERE from_feed = 'ghcnd' AND to_feed = 'ghcnd' AND km <= 25 AND abs(a.obs_date - b.obs_date) <= 1
), reach(node, member) AS (
  SELECT a, a FROM edges UNION SELECT node, b FROM reach JOIN edges ON a = member
)
SELECT min(obs_date) AS start_date, arg_min(ghcn_id, node) AS first_ghcn_id,
       max(obs_date) AS end_date, count(DISTINCT ghcn_id) AS station_count,
       count(*) AS station_days, avg(precip) AS mean_precip, max(precip) AS peak_precip,
       first(obs_date ORDER BY precip DESC, node) AS peak_date,
       first(ghcn_id ORDER BY precip DESC, node) AS peak_ghcn_id
FROM heavy JOIN (SELECT node, min(member) AS storm FROM reach GROUP BY node) USING (node)
GROUP BY storm
