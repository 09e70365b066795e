WITH loads AS (
  SELECT 'synoptic' AS feed, station_id AS source_id, received_at,
         struct_pack(site_name := station_name, latitude, longitude,
                     elevation_m := elevation_ft * 0.3048, state_code, local_timezone) AS site
  FROM synoptic_meta
  UNION
  SELECT 'ghcnd', ghcn_id, received_at,
         struct_pack(site_name := ghcn_name, latitude, longitude, elevation_m := elevation,
                     state_code := NULL, local_timezone := NULL)
  FROM ghcnd_meta
), changes AS (
  SELECT * FROM loads
  QUALIFY site IS DISTINCT FROM lag(site) OVER (PARTITION BY feed, source_id ORDER BY received_at)
)
SELECT feed, source_id, (row_number() OVER in_order)::INT AS version_number, site.*,
       received_at AS valid_from, lead(received_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY feed, source_id ORDER BY received_at)
