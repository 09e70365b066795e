WITH messages AS (
  SELECT DISTINCT station_id, received_at, (epoch_us(received_at) - epoch_us(date_time)) / 1e6 AS delay
  FROM synoptic_weather
)
SELECT station_id, timezone('UTC', received_at)::DATE AS received_date, count(*) AS message_count,
       count(*) FILTER (delay > 7200) AS late_count, max(delay) AS max_delay_seconds
FROM messages
GROUP BY ALL
