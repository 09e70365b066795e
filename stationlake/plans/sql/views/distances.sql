-- The great-circle distance between every two located stations, by brute force.
WITH places AS (
  SELECT 'synoptic' AS feed, station_id AS id, radians(latitude) AS y, radians(longitude) AS x
  FROM synoptic_stations
  UNION ALL
  SELECT 'ghcnd', ghcn_id, radians(latitude), radians(longitude) FROM ghcnd_stations
)
SELECT a.feed AS from_feed, a.id AS from_id, b.feed AS to_feed, b.id AS to_id,
       2 * 6371 * asin(least(1, sqrt(
         sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2))) AS km
FROM places a JOIN places b ON a.x + a.y + b.x + b.y IS NOT NULL
