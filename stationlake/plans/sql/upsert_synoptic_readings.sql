SELECT n.* EXCLUDE (received_at, file_name, line_number),
       CASE WHEN o.station_id IS NULL THEN 'inserted'
            WHEN [n.air_temp, n.precip_increment, n.relative_humidity, n.wind_speed, n.wind_direction]
                 IS DISTINCT FROM
                 [o.air_temp, o.precip_increment, o.relative_humidity, o.wind_speed, o.wind_direction]
            THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM last_raw_readings n
LEFT JOIN current_readings o ON o.station_id = n.station_id AND o.date_time = n.date_time
UNION ALL
SELECT * EXCLUDE (received_at), 'kept'
FROM current_readings ANTI JOIN last_raw_readings USING (station_id, date_time)
