SELECT * FROM unified_stations
