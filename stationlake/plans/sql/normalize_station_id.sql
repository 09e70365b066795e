SELECT request_id, unnest(station_ids) AS station_id FROM parsed_requests
