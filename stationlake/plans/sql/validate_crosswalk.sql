SELECT station_id, ghcn_id, copies,
       CASE WHEN station_id IS NULL OR ghcn_id IS NULL THEN 'null_key'
            WHEN EXISTS (FROM crosswalk c WHERE c.station_id = p.station_id AND c.ghcn_id <> p.ghcn_id)
            THEN 'conflict' ELSE 'ok' END AS status,
       EXISTS (FROM synoptic_meta m WHERE m.station_id = p.station_id) AS in_synoptic,
       EXISTS (FROM ghcnd_meta m WHERE m.ghcn_id = p.ghcn_id) AS in_ghcnd,
       (SELECT count(DISTINCT c.station_id) FROM crosswalk c WHERE c.ghcn_id = p.ghcn_id) AS shared_by
FROM (SELECT station_id, ghcn_id, count(*) AS copies FROM crosswalk GROUP BY ALL) p
