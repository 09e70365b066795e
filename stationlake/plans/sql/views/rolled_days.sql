-- Readings rolled up to each station's local day.
SELECT station_id, timezone(known_zone, date_time)::DATE AS obs_date,
       min(air_temp) AS tmin, max(air_temp) AS tmax, round(sum(precip_increment), 9) AS precip,
       count(*) AS reading_count, max(r.received_at) AS updated_at
FROM current_readings r
JOIN synoptic_stations USING (station_id)
JOIN zone_names ON known_zone = local_timezone
GROUP BY ALL
