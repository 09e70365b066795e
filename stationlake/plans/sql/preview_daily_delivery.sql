WITH last_files AS (
  SELECT * FROM raw_days
  QUALIFY rank() OVER (PARTITION BY ghcn_id ORDER BY received_at DESC, file_name DESC) = 1
), delivered AS (
  SELECT ghcn_id, obs_date, [tmin, tmax, precip, snow] AS new_values FROM last_files
  QUALIFY line_number = max(line_number) OVER (PARTITION BY ghcn_id, obs_date)
), stored AS (
  SELECT ghcn_id, obs_date, [tmin, tmax, precip, snow] AS old_values FROM current_days
  WHERE ghcn_id IN (SELECT ghcn_id FROM delivered)
)
SELECT ghcn_id,
       count(*) - count(old_values) AS added_days,
       count(old_values) FILTER (new_values IS NOT NULL AND old_values IS DISTINCT FROM new_values)
         AS changed_days,
       count(*) FILTER (old_values IS NOT DISTINCT FROM new_values) AS unchanged_days,
       count(*) - count(new_values) AS dropped_days
FROM stored FULL JOIN delivered USING (ghcn_id, obs_date)
GROUP BY ALL
