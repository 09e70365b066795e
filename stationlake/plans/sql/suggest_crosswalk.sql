SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY round(km * 1000), ghcn_id))::INT AS choice,
       ghcn_id, km AS distance_km, elevation_ft * 0.3048 - elevation AS elevation_diff_m
FROM distances
JOIN synoptic_stations ON from_feed = 'synoptic' AND from_id = station_id
JOIN ghcnd_stations ON to_feed = 'ghcnd' AND to_id = ghcn_id
WHERE km <= 25
  AND NOT EXISTS (FROM crosswalk c WHERE c.station_id = from_id AND c.ghcn_id IS NOT NULL)
QUALIFY choice <= 3
