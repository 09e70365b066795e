SELECT feed, column_name, count(DISTINCT file_name) AS file_count,
       min(place)::INT AS min_position, max(place)::INT AS max_position,
       count(cell) AS value_count, count(number) AS numeric_count
FROM raw_cells
GROUP BY ALL
