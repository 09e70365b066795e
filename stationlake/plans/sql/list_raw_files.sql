SELECT feed, file_name, strlen(file_text) AS size_bytes, is_data_file,
       CASE WHEN is_data_file AND file_text <> '' THEN nullif(first(file_name) OVER same, file_name)
       END AS copy_of
FROM raw_files
WINDOW same AS (PARTITION BY feed, is_data_file, file_text ORDER BY received_at, file_name)
