-- Data lines with their header, their station and time, and the reason why they are unsound.
WITH split AS (
  SELECT *,
         [trim(replace(regexp_replace(trim(f[2:], ' '), '^"((?:[^"]|"")*)"?$', '\1'), '""', '"'), ' ')
          FOR f IN regexp_extract_all(',' || line_text, ',(?: *"(?:[^"]|"")*"?)?[^,]*')] AS fields
  FROM raw_lines WHERE has_content
), bound AS (
  SELECT l.*, h.fields AS header,
         list_position(h.fields, if(feed = 'ghcnd', 'STATION', 'Station_ID')) AS station_place,
         list_position(h.fields, if(feed = 'ghcnd', 'DATE', 'Date_Time')) AS time_place,
         l.fields[station_place] AS station, l.fields[time_place] AS stamp
  FROM split l JOIN split h USING (feed, file_name)
  WHERE h.line_rank = 1 AND l.line_rank > if(feed = 'ghcnd', 1, 2)
)
SELECT *,
       CASE WHEN feed = 'ghcnd' AND regexp_full_match(stamp, '\d{4}-\d\d-\d\d')
            THEN try_cast(stamp AS DATE) END AS obs_date,
       CASE WHEN feed = 'synoptic' AND regexp_full_match(
                   stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:?\d\d)')
            THEN try_cast(stamp AS TIMESTAMPTZ) END AS date_time,
       CASE WHEN station_place IS NULL OR time_place IS NULL THEN 'bad_header'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN station = '' THEN 'no_station'
            WHEN obs_date IS NULL AND date_time IS NULL THEN 'bad_time' END AS reason
FROM bound
