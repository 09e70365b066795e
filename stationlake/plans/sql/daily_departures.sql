SELECT d.station_id, d.obs_date, d.tmax, count(*) AS peer_count, d.tmax - avg(p.tmax) AS departure,
       100 * avg((1 + sign(d.tmax - p.tmax)) / 2) AS percentile
FROM unified_days d
JOIN unified_days p ON p.station_id = d.station_id AND month(p.obs_date) = month(d.obs_date)
WHERE d.tmax IS NOT NULL AND p.tmax IS NOT NULL
GROUP BY d.station_id, d.obs_date, d.tmax
HAVING count(*) >= 20
