SELECT * EXCLUDE (updated_at) FROM rolled_days
