WITH wet AS (
  SELECT *, epoch_us(date_time)
            - lag(epoch_us(date_time)) OVER (PARTITION BY station_id ORDER BY date_time) AS pause
  FROM current_readings WHERE precip_increment > 0
), numbered AS (
  SELECT *, count(*) FILTER (pause >= 6 * 3.6e9) OVER (PARTITION BY station_id ORDER BY date_time)
            AS event_number
  FROM wet
)
SELECT station_id, min(date_time) AS start_time, max(date_time) AS end_time,
       count(*) AS wet_readings, round(sum(precip_increment), 9) AS total_precip,
       max(precip_increment) AS peak_increment
FROM numbered
GROUP BY station_id, event_number
