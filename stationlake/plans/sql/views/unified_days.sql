-- Daily values first, with roll-ups filling the gaps.
SELECT station_id, obs_date, coalesce(tmin, own_tmin) AS tmin, coalesce(tmax, own_tmax) AS tmax,
       coalesce(precip, own_precip) AS precip,
       CASE WHEN station_id NOT IN (SELECT station_id FROM synoptic_meta) THEN snow END AS snow
FROM both_series
