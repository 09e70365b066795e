-- The last delivered line for each station and instant.
SELECT DISTINCT ON (station_id, date_time) * FROM raw_readings
ORDER BY received_at DESC, file_name DESC, line_number DESC
