WITH zoned AS (
  SELECT station_id, known_zone FROM synoptic_stations JOIN zone_names ON known_zone = local_timezone
)
SELECT from_id AS station_id, known_zone AS suggested_zone, to_id AS neighbor_id, km AS distance_km
FROM distances JOIN zoned ON zoned.station_id = to_id
WHERE from_feed = 'synoptic' AND to_feed = 'synoptic' AND km <= 200
  AND from_id NOT IN (SELECT station_id FROM zoned)
QUALIFY row_number() OVER (PARTITION BY from_id ORDER BY round(km * 1000), to_id) = 1
