SELECT feed, file_name, line_number, reason, line_text FROM data_lines WHERE reason IS NOT NULL
