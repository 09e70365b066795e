SELECT r.request_id, r.station_ids, r.zone_name, r.status, ok.min_date, ok.max_date, ok.start_time,
       ok.end_time, (epoch(ok.end_time) - epoch(ok.start_time)) / 3600 AS span_hours
FROM parsed_requests r
LEFT JOIN parsed_requests ok ON ok.request_id = r.request_id AND ok.status = 'ok'
