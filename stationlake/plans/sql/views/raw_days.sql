-- The sound lines of the daily files, in standard units.
SELECT station AS ghcn_id, obs_date,
       max(known) FILTER (column_name = 'LATITUDE') AS latitude,
       max(known) FILTER (column_name = 'LONGITUDE') AS longitude,
       max(known) FILTER (column_name = 'ELEVATION') AS elevation,
       max(cell) FILTER (column_name = 'NAME') AS ghcn_name,
       max(known) FILTER (column_name = 'TMIN') / 10 AS tmin,
       max(known) FILTER (column_name = 'TMAX') / 10 AS tmax,
       max(known) FILTER (column_name = 'PRCP') / 10 AS precip,
       max(known) FILTER (column_name = 'SNOW') AS snow,
       received_at, file_name, line_number
FROM (SELECT *, nullif(number, -9999) AS known FROM raw_cells WHERE feed = 'ghcnd')
GROUP BY ALL
