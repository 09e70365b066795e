SELECT * FROM synoptic_meta UNION ALL BY NAME SELECT * FROM ghcnd_meta
