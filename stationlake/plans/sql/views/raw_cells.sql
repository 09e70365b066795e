-- Each field of each sound line under its header name, as text and as a number.
WITH cells AS (
  SELECT feed, file_name, received_at, line_number, station, obs_date, date_time, header,
         unnest(header) AS column_name, generate_subscripts(header, 1) AS place,
         nullif(unnest(fields), '') AS cell
  FROM data_lines WHERE reason IS NULL
)
SELECT * EXCLUDE (header),
       CASE WHEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?') THEN cell::DOUBLE END AS number
FROM cells WHERE place = list_position(header, column_name)
