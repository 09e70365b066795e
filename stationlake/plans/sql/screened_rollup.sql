WITH judged AS (
  SELECT r.*,
         count(*) FILTER (check_name IN ('temp_range', 'spike', 'stuck')) > 0 AS bad_temp,
         count(*) FILTER (check_name = 'negative_precip') > 0 AS bad_precip
  FROM current_readings r LEFT JOIN reading_flags USING (station_id, date_time)
  GROUP BY ALL
)
SELECT station_id, timezone(known_zone, date_time)::DATE AS obs_date,
       min(air_temp) FILTER (NOT bad_temp) AS tmin, max(air_temp) FILTER (NOT bad_temp) AS tmax,
       sum(precip_increment) FILTER (NOT bad_precip) AS precip, count(*) AS reading_count,
       count(*) FILTER (bad_temp) AS dropped_temps,
       count(*) FILTER (bad_precip) AS dropped_increments
FROM judged
JOIN synoptic_stations USING (station_id)
JOIN zone_names ON known_zone = local_timezone
GROUP BY ALL
