-- The stations that are paired with exactly one daily id.
SELECT station_id, min(ghcn_id) AS ghcn_id
FROM crosswalk
WHERE station_id IS NOT NULL
GROUP BY station_id
HAVING count(DISTINCT ghcn_id) = 1
