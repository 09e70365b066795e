SELECT 'synoptic_weather' AS table_name, count(*) AS row_count,
       count(DISTINCT station_id) AS station_count
FROM raw_readings
UNION ALL
SELECT 'synoptic_meta', count(*), count(DISTINCT station_id) FROM raw_stations
UNION ALL
SELECT 'ghcnd_weather', count(*), count(DISTINCT ghcn_id) FROM raw_days
UNION ALL
SELECT 'ghcnd_meta', count(*), count(DISTINCT ghcn_id)
FROM (SELECT DISTINCT ghcn_id, latitude, longitude, elevation, ghcn_name FROM raw_days)
UNION ALL
SELECT 'unified_meta', count(*), count(*)
FROM (SELECT station_id FROM raw_stations UNION SELECT station_id FROM links)
UNION ALL
SELECT 'unified_daily_weather', count(*), count(DISTINCT station_id) FROM raw_unified_days
