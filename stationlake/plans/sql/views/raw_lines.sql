-- The numbered lines of the data files. A line's rank counts those with content up to it.
WITH cut AS (
  SELECT feed, file_name, received_at, string_split(ltrim(file_text, chr(65279)), chr(10)) AS parts
  FROM raw_files WHERE is_data_file
), numbered AS (
  SELECT feed, file_name, received_at, generate_subscripts(parts, 1) AS line_number,
         regexp_replace(unnest(parts), '\r$', '') AS line_text
  FROM cut
)
SELECT *, trim(line_text, ' ') <> '' AND line_text NOT LIKE '#%' AS has_content,
       sum(has_content::INT) OVER (PARTITION BY feed, file_name ORDER BY line_number) AS line_rank
FROM numbered
