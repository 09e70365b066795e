SELECT station_id, ghcn_id FROM crosswalk
