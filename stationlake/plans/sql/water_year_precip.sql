SELECT station_id, obs_date, year(obs_date + INTERVAL 3 MONTH)::INT AS water_year, precip,
       sum(precip) OVER so_far AS precip_to_date,
       (obs_date - make_date(water_year - 1, 9, 30) - count(precip) OVER so_far)::INT AS missing_days
FROM unified_days
WINDOW so_far AS (PARTITION BY station_id, water_year ORDER BY obs_date)
