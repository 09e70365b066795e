SELECT * FROM ghcnd_weather WHERE ghcn_id IN (SELECT ghcn_id FROM crosswalk)
