-- Each current reading once for every check that it fails.
WITH steps AS (
  SELECT station_id, date_time, air_temp,
         round(air_temp - lag(air_temp) OVER in_order, 6) AS over_previous,
         round(air_temp - lead(air_temp) OVER in_order, 6) AS over_next,
         epoch_us(date_time) - epoch_us(lag(date_time) OVER in_order) AS since,
         epoch_us(lead(date_time) OVER in_order) - epoch_us(date_time) AS until,
         row_number() OVER in_order
           - row_number() OVER (PARTITION BY station_id, air_temp ORDER BY date_time) AS run
  FROM current_readings WHERE air_temp IS NOT NULL
  WINDOW in_order AS (PARTITION BY station_id ORDER BY date_time)
)
SELECT station_id, date_time, 'temp_range' AS check_name, air_temp AS flagged_value
FROM current_readings WHERE air_temp NOT BETWEEN -89 AND 57
UNION ALL
SELECT station_id, date_time, 'humidity_range', relative_humidity
FROM current_readings WHERE relative_humidity NOT BETWEEN 0 AND 100
UNION ALL
SELECT station_id, date_time, 'negative_precip', precip_increment
FROM current_readings WHERE precip_increment < 0
UNION ALL
SELECT station_id, date_time, 'spike', air_temp
FROM steps
WHERE since <= 3 * 3.6e9 AND until <= 3 * 3.6e9
  AND (over_previous > 10 AND over_next > 10 OR over_previous < -10 AND over_next < -10)
UNION ALL
SELECT station_id, date_time, 'stuck', air_temp
FROM steps
WINDOW whole AS (PARTITION BY station_id, air_temp, run)
QUALIFY count(*) OVER whole >= 6
    AND epoch_us(max(date_time) OVER whole) - epoch_us(min(date_time) OVER whole) >= 12 * 3.6e9
