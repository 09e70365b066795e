WITH marked AS (
  SELECT *, year(obs_date)::INT AS obs_year,
         if(count(precip) OVER five_days = 5, sum(precip) OVER five_days, NULL) AS five_day_total,
         obs_date - (row_number() OVER (PARTITION BY ghcn_id, precip >= 1 ORDER BY obs_date))::INT
           AS run
  FROM current_days
  WINDOW five_days AS (
    PARTITION BY ghcn_id, year(obs_date) ORDER BY obs_date RANGE INTERVAL 4 DAY PRECEDING)
), spells AS (
  SELECT *, count(*) OVER (PARTITION BY ghcn_id, obs_year, precip >= 1, run) AS spell FROM marked
)
SELECT ghcn_id, obs_year, count(*)::INT AS day_count,
       (count(*) FILTER (tmin < 0))::INT AS frost_days,
       (count(*) FILTER (tmax > 25))::INT AS summer_days,
       max(precip) AS max_1day_precip, round(max(five_day_total), 9) AS max_5day_precip,
       max(if(precip < 1, spell, 0))::INT AS longest_dry_spell,
       max(if(precip >= 1, spell, 0))::INT AS longest_wet_spell
FROM spells
GROUP BY ghcn_id, obs_year
