SELECT * EXCLUDE (latitude, longitude), latitude, longitude FROM unified_stations
