-- The latest-received row of each sub-daily station.
SELECT * FROM synoptic_meta
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY received_at DESC) = 1
