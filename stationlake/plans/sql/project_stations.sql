SELECT * EXCLUDE (received_at) FROM raw_stations
