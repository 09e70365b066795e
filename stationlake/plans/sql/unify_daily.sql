SELECT * FROM unified_days
