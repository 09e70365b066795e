WITH loads AS (
  SELECT *, CASE WHEN received_at < TIMESTAMPTZ '2025-01-17 00:00:00+00' THEN 1
                 WHEN received_at < TIMESTAMPTZ '2025-01-19 00:00:00+00' THEN 2 ELSE 3 END AS due
  FROM (
    SELECT 'synoptic_weather' AS table_name, station_id AS source_id, received_at, date_time
    FROM raw_readings
    UNION ALL SELECT 'synoptic_meta', station_id, received_at, NULL FROM raw_stations
    UNION ALL SELECT 'ghcnd_weather', ghcn_id, received_at, NULL FROM raw_days
    UNION ALL SELECT 'ghcnd_meta', ghcn_id, min(received_at), NULL FROM raw_days
              GROUP BY ghcn_id, latitude, longitude, elevation, ghcn_name
  )
)
SELECT run_number::INT AS run_number, table_name, source_id,
       if(run_number >= 3 AND table_name = 'synoptic_weather',
          count(DISTINCT date_time) FILTER (due < 3) + count(*) FILTER (due = 3),
          count(*)) AS row_count,
       count(*) FILTER (due = run_number) AS rows_added
FROM loads JOIN range(1, 5) runs(run_number) ON due <= run_number
GROUP BY runs.run_number, table_name, source_id
