SELECT request_id, zone_name, start_time FROM parsed_requests WHERE status = 'ok'
