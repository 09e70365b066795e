WITH wet AS (
  SELECT *, floor(epoch(date_time) / 3600) - unnest([0, 1, 2]) AS first_hour
  FROM current_readings WHERE precip_increment > 0
)
SELECT station_id, to_timestamp(first_hour * 3600) AS window_start,
       to_timestamp((first_hour + 3) * 3600) AS window_end,
       round(sum(precip_increment), 6) AS total_precip, count(*) AS wet_readings,
       station_name, state_code
FROM wet LEFT JOIN synoptic_stations USING (station_id)
GROUP BY ALL
HAVING total_precip >= 20
