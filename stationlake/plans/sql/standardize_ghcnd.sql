SELECT * FROM raw_days
