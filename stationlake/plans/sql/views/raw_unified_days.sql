-- The unified daily record as built from the raw files alone.
WITH last_preambles AS (
  SELECT DISTINCT ON (station_id) * FROM raw_stations ORDER BY received_at DESC, file_name DESC
), rolled AS (
  SELECT station_id, timezone(known_zone, date_time)::DATE AS obs_date, min(air_temp) AS tmin,
         max(air_temp) AS tmax, round(sum(precip_increment), 9) AS precip
  FROM last_raw_readings
  JOIN last_preambles USING (station_id)
  JOIN zone_names ON known_zone = local_timezone
  GROUP BY ALL
), filed AS (
  SELECT * FROM links JOIN last_raw_days USING (ghcn_id)
)
SELECT station_id, obs_date, coalesce(d.tmin, r.tmin) AS tmin, coalesce(d.tmax, r.tmax) AS tmax,
       coalesce(d.precip, r.precip) AS precip,
       CASE WHEN station_id NOT IN (SELECT station_id FROM raw_stations) THEN snow END AS snow
FROM rolled r FULL JOIN filed d USING (station_id, obs_date)
