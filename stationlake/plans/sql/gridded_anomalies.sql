WITH anomalies AS (
  SELECT *, mean_temp - avg(mean_temp) OVER season AS anomaly
  FROM monthly_means
  WINDOW season AS (PARTITION BY ghcn_id, month(month_start))
  QUALIFY count(*) OVER season >= 3
)
SELECT (floor(latitude / 5) * 5)::INT AS cell_lat, (floor(longitude / 5) * 5)::INT AS cell_lon,
       month_start, count(*) AS station_count, avg(anomaly) AS mean_anomaly
FROM anomalies JOIN ghcnd_stations USING (ghcn_id)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
