WITH old_readings AS (
  SELECT DISTINCT ON (station_id, date_time) * FROM synoptic_weather
  WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' ORDER BY received_at DESC
), old_days AS (
  SELECT DISTINCT ON (station_id, obs_date) * FROM ghcnd_weather JOIN links USING (ghcn_id)
  WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' ORDER BY received_at DESC
), old_rolled AS (
  SELECT station_id, timezone(known_zone, date_time)::DATE AS obs_date, min(air_temp) AS tmin,
         max(air_temp) AS tmax, round(sum(precip_increment), 9) AS precip
  FROM old_readings
  JOIN synoptic_stations USING (station_id)
  JOIN zone_names ON known_zone = local_timezone
  GROUP BY ALL
), old_record AS (
  SELECT station_id, obs_date, 'updated' AS kind, coalesce(d.tmin, r.tmin) AS old_tmin,
         coalesce(d.tmax, r.tmax) AS old_tmax, coalesce(d.precip, r.precip) AS old_precip
  FROM old_rolled r FULL JOIN old_days d USING (station_id, obs_date)
)
SELECT station_id, obs_date, coalesce(kind, 'inserted') AS change_kind, tmin, tmax, precip,
       old_tmin, old_tmax, old_precip
FROM unified_days LEFT JOIN old_record USING (station_id, obs_date)
WHERE kind IS NULL OR [round(x, 6) FOR x IN [tmin, tmax, precip]]
     IS DISTINCT FROM [round(x, 6) FOR x IN [old_tmin, old_tmax, old_precip]]
