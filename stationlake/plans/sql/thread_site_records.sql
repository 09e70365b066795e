WITH RECURSIVE ranks AS (
  SELECT ghcn_id, row_number() OVER (ORDER BY max(obs_date) DESC, ghcn_id) AS place
  FROM current_days GROUP BY ghcn_id
), edges AS (
  SELECT a.place AS a, b.place AS b
  FROM distances JOIN ranks a ON a.ghcn_id = from_id JOIN ranks b ON b.ghcn_id = to_id
  WHERE from_feed = 'ghcnd' AND to_feed = 'ghcnd' AND km <= 1
), reach(place, member) AS (
  SELECT place, place FROM ranks UNION SELECT place, b FROM reach JOIN edges ON a = member
), sites AS (
  SELECT reach.place, arg_min(ghcn_id, member) AS site_id
  FROM reach JOIN ranks ON ranks.place = member GROUP BY reach.place
)
SELECT site_id, obs_date, count(*)::INT AS station_count,
       arg_min(tmin, place) AS tmin,
       arg_min(tmax, place) AS tmax,
       arg_min(precip, place) AS precip,
       arg_min(snow, place) AS snow,
       arg_min(ghcn_id, place) FILTER (d.tmin IS NOT NULL) AS tmin_from,
       arg_min(ghcn_id, place) FILTER (d.tmax IS NOT NULL) AS tmax_from,
       arg_min(ghcn_id, place) FILTER (d.precip IS NOT NULL) AS precip_from,
       arg_min(ghcn_id, place) FILTER (d.snow IS NOT NULL) AS snow_from
FROM current_days d JOIN ranks USING (ghcn_id) JOIN sites USING (place)
GROUP BY site_id, obs_date
