SELECT DISTINCT ghcn_id FROM crosswalk WHERE ghcn_id IS NOT NULL
