SELECT * FROM synoptic_stations LEFT JOIN crosswalk USING (station_id)
