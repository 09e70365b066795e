-- The files of both feeds.
SELECT *, file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AS is_data_file
FROM (SELECT 'synoptic' AS feed, * FROM synoptic_files UNION ALL SELECT 'ghcnd', * FROM ghcnd_files)
