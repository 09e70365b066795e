SELECT * FROM rolled_days
