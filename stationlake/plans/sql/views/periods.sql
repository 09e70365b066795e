-- One row per station of each request with valid dates. A bad zone leaves the times null.
SELECT request_id, unnest(station_ids) AS station_id, requested_at, known_zone AS zone_name,
       min_date, max_date, start_time, end_time
FROM parsed_requests
WHERE status IN ('ok', 'bad_zone')
