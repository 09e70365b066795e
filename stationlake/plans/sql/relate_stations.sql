SELECT * FROM synoptic_meta LEFT JOIN crosswalk USING (station_id)
