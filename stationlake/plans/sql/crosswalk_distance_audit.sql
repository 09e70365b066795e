SELECT station_id, ghcn_id, km AS distance_km, elevation_ft * 0.3048 - elevation AS elevation_diff_m,
       CASE WHEN km IS NOT NULL THEN s.latitude < g.latitude AND g.longitude < s.longitude
                                  OR g.latitude < s.latitude AND s.longitude < g.longitude
       END AS mixes_feeds
FROM (SELECT DISTINCT * FROM crosswalk)
JOIN synoptic_stations s USING (station_id)
JOIN ghcnd_stations g USING (ghcn_id)
LEFT JOIN distances
  ON from_feed = 'synoptic' AND from_id = station_id AND to_feed = 'ghcnd' AND to_id = ghcn_id
