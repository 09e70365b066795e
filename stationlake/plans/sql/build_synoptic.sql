SELECT * EXCLUDE (received_at, file_name, line_number) FROM raw_readings
