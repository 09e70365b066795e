SELECT s.station_id, r.* EXCLUDE (station_id, received_at, file_name, line_number)
FROM raw_stations s JOIN raw_readings r ON r.file_name = s.file_name
