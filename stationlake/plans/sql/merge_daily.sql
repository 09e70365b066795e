SELECT station_id, obs_date, coalesce(b.tmin, own_tmin) AS tmin, coalesce(b.tmax, own_tmax) AS tmax,
       coalesce(b.precip, own_precip) AS precip,
       CASE WHEN b.tmin IS NOT NULL THEN 'ghcnd'
            WHEN own_tmin IS NOT NULL THEN 'synoptic' END AS tmin_source,
       CASE WHEN b.tmax IS NOT NULL THEN 'ghcnd'
            WHEN own_tmax IS NOT NULL THEN 'synoptic' END AS tmax_source,
       CASE WHEN b.precip IS NOT NULL THEN 'ghcnd'
            WHEN own_precip IS NOT NULL THEN 'synoptic' END AS precip_source
FROM both_series b
