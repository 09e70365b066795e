WITH gauged AS (
  SELECT *, unnest([1, 6, 24]) AS window_hours FROM current_readings WHERE precip_increment >= 0
), totals AS (
  SELECT station_id, window_hours,
         round(sum(precip_increment) OVER (
           PARTITION BY station_id, window_hours ORDER BY epoch_us(date_time)
           RANGE window_hours * 3600000000 - 1 PRECEDING), 6) AS peak_precip,
         date_time AS peak_end
  FROM gauged
)
SELECT DISTINCT ON (station_id, window_hours) * FROM totals ORDER BY peak_precip DESC, peak_end
