WITH units AS (
  SELECT file_name, [nullif(trim(unit, ' "'), '') FOR unit IN string_split(line_text, ',')] AS units
  FROM raw_lines WHERE feed = 'synoptic' AND line_rank = 2
), ways(old_unit, new_unit, plus, times) AS (
  VALUES ('Celsius', 'Kelvin', 273.15, 1), ('Fahrenheit', 'Kelvin', 459.67, 5 / 9),
         ('Inches', 'Millimeters', 0, 25.4), ('Miles/hour', 'm/s', 0, 0.44704),
         ('Hectopascals', 'Pascals', 0, 100)
)
SELECT file_name, line_number, column_name AS source_column, station AS station_id, date_time,
       units[place] AS source_unit,
       CASE WHEN column_name IN ('air_temp', 'air_temp_set_1') THEN 'temperature'
            WHEN column_name IN ('precip_increment', 'precip_set_1') THEN 'precipitation'
            ELSE column_name END AS measure_name,
       coalesce((number + plus) * times, number) AS measure_value,
       coalesce(new_unit, source_unit) AS unit_name
FROM raw_cells JOIN units USING (file_name) LEFT JOIN ways ON old_unit = units[place]
WHERE feed = 'synoptic' AND number IS NOT NULL AND column_name NOT IN ('Station_ID', 'Date_Time')
