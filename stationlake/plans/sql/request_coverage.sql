SELECT request_id, p.station_id, max_date - min_date AS days_requested,
       count(DISTINCT timezone(zone_name, date_time)::DATE) AS days_with_readings,
       count(DISTINCT date_time) AS reading_count,
       CASE WHEN p.station_id NOT IN (SELECT station_id FROM synoptic_weather) THEN 'unknown_station'
            WHEN days_with_readings = 0 THEN 'empty'
            WHEN days_with_readings = days_requested THEN 'complete'
            ELSE 'partial' END AS status
FROM periods p
LEFT JOIN synoptic_weather w
  ON w.station_id = p.station_id AND date_time >= start_time AND date_time < end_time
WHERE zone_name IS NOT NULL
GROUP BY request_id, p.station_id, min_date, max_date
