-- The preamble of each sub-daily file that names a station.
WITH entries AS (
  SELECT file_name, received_at, trim(split_part(line_text[2:], ':', 1), ' ') AS label,
         nullif(trim(regexp_extract(line_text, ':(.*)', 1), ' '), '') AS cell,
         CASE WHEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?') THEN cell::DOUBLE END AS number
  FROM raw_lines WHERE feed = 'synoptic' AND line_rank = 0
)
SELECT file_name,
       max(cell) FILTER (label = 'STATION') AS station_id,
       max(cell) FILTER (label = 'STATION NAME') AS station_name,
       max(number) FILTER (label = 'LATITUDE') AS latitude,
       max(number) FILTER (label = 'LONGITUDE') AS longitude,
       max(number) FILTER (label = 'ELEVATION [ft]') AS elevation_ft,
       max(cell) FILTER (label = 'STATE') AS state_code,
       max(cell) FILTER (label = 'LOCAL_TIMEZONE') AS local_timezone,
       received_at
FROM entries
GROUP BY ALL
HAVING station_id IS NOT NULL
