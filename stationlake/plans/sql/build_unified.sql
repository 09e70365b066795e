SELECT * FROM raw_unified_days
