SELECT station_id, date_time AS last_seen,
       lead(date_time) OVER (PARTITION BY station_id ORDER BY date_time) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(date_time) OVER ())) - epoch_us(date_time)) / 3.6e9
         AS outage_hours
FROM current_readings
QUALIFY outage_hours > 12
