-- The latest-received version of each reading.
SELECT * FROM synoptic_weather
QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY received_at DESC) = 1
