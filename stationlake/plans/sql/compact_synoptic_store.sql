SELECT station_id, year(timezone('UTC', date_time))::INT AS obs_year, count(*) AS rows_before,
       count(*) - count(DISTINCT w) AS repeats_removed,
       count(DISTINCT w) - count(DISTINCT date_time) AS superseded_removed,
       count(DISTINCT date_time) AS rows_after,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM synoptic_weather w
GROUP BY ALL
