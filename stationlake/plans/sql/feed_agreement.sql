WITH differences AS (
  SELECT station_id, ghcn_id, unnest(['tmin', 'tmax', 'precip']) AS element,
         unnest([own_tmin - tmin, own_tmax - tmax, own_precip - precip]) AS difference
  FROM both_series
)
SELECT station_id, element, ghcn_id, count(*) AS paired_days, avg(difference) AS bias,
       avg(abs(difference)) AS mean_abs_diff, sqrt(avg(difference ** 2)) AS rms_diff
FROM differences
WHERE difference IS NOT NULL
GROUP BY ALL
