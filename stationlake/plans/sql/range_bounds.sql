SELECT request_id, min_date, max_date FROM parsed_requests WHERE status = 'ok'
