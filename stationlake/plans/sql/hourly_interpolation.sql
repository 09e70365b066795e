WITH points AS (
  SELECT station_id, epoch_us(date_time) AS micros, air_temp
  FROM current_readings WHERE air_temp IS NOT NULL
), grid AS (
  SELECT station_id, 3600000000 * unnest(generate_series(
           ceil(min(micros) / 3.6e9)::BIGINT, floor(max(micros) / 3.6e9)::BIGINT)) AS micros
  FROM points GROUP BY station_id
), bordered AS (
  SELECT g.*, b.air_temp AS earlier, a.air_temp AS later, g.micros - b.micros AS since,
         a.micros - b.micros AS gap
  FROM grid g
  ASOF JOIN points b ON b.station_id = g.station_id AND b.micros <= g.micros
  ASOF JOIN points a ON a.station_id = g.station_id AND a.micros >= g.micros
)
SELECT station_id, timezone('UTC', make_timestamp(micros)) AS grid_time,
       CASE WHEN gap = 0 THEN earlier
            WHEN gap <= 6 * 3.6e9 THEN earlier + (later - earlier) * (since / gap) END AS air_temp,
       CASE WHEN gap = 0 THEN 'observed' WHEN gap <= 6 * 3.6e9 THEN 'interpolated' ELSE 'gap'
       END AS origin
FROM bordered
