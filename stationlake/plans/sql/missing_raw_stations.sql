SELECT ghcn_id, count(DISTINCT station_id) AS wanted_by
FROM crosswalk
WHERE ghcn_id IS NOT NULL AND ghcn_id || '.csv' NOT IN (SELECT file_name FROM ghcnd_files)
GROUP BY ghcn_id
