SELECT request_id, zone_name, end_time FROM parsed_requests WHERE status = 'ok'
