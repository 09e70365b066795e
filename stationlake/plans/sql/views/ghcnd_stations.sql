-- The latest-received row of each daily station.
SELECT * FROM ghcnd_meta
QUALIFY row_number() OVER (PARTITION BY ghcn_id ORDER BY received_at DESC) = 1
