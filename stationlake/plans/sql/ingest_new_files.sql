SELECT 'synoptic' AS feed, file_name, count(*) AS row_count FROM raw_readings GROUP BY ALL
UNION ALL
SELECT 'ghcnd', file_name, count(*) FROM last_raw_days GROUP BY ALL
