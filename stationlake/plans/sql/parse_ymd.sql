SELECT request_id, unnest(date_range) AS typed, unnest(dates) AS parsed
FROM fetch_requests JOIN parsed_requests USING (request_id)
