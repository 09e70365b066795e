SELECT station_id, obs_date, coalesce(own_tmin, b.tmin) AS tmin, coalesce(own_tmax, b.tmax) AS tmax,
       coalesce(own_precip, b.precip) AS precip,
       CASE WHEN own_tmin IS NOT NULL THEN 'synoptic'
            WHEN b.tmin IS NOT NULL THEN 'ghcnd' END AS tmin_source,
       CASE WHEN own_tmax IS NOT NULL THEN 'synoptic'
            WHEN b.tmax IS NOT NULL THEN 'ghcnd' END AS tmax_source,
       CASE WHEN own_precip IS NOT NULL THEN 'synoptic'
            WHEN b.precip IS NOT NULL THEN 'ghcnd' END AS precip_source
FROM both_series b
