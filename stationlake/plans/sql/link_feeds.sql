SELECT * FROM both_stations
