SELECT * FROM synoptic_weather
WHERE station_id IN (SELECT unnest(station_ids) FROM parsed_requests)
