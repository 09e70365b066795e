SELECT d.ghcn_id, d.obs_date, v.column_name AS element, v.number AS raw_value,
       nullif(trim(split_part(f.cell, ',', 1), ' '), '') AS measurement_flag,
       nullif(trim(split_part(f.cell, ',', 2), ' '), '') AS quality_flag,
       nullif(trim(split_part(f.cell, ',', 3), ' '), '') AS source_flag
FROM last_raw_days d
JOIN raw_cells v ON v.feed = 'ghcnd' AND v.file_name = d.file_name AND v.line_number = d.line_number
LEFT JOIN raw_cells f ON f.feed = v.feed AND f.file_name = v.file_name
  AND f.line_number = v.line_number AND f.column_name = v.column_name || '_ATTRIBUTES'
WHERE v.number <> -9999 AND NOT ends_with(v.column_name, '_ATTRIBUTES')
  AND v.column_name NOT IN ('STATION', 'DATE', 'LATITUDE', 'LONGITUDE', 'ELEVATION', 'NAME')
