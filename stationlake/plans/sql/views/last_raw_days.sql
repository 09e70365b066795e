-- The last delivered line for each daily station and date.
SELECT DISTINCT ON (ghcn_id, obs_date) * FROM raw_days
ORDER BY received_at DESC, file_name DESC, line_number DESC
