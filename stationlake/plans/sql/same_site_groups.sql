WITH RECURSIVE pairs AS (
  SELECT 'synoptic:' || station_id AS a, 'ghcnd:' || ghcn_id AS b
  FROM crosswalk WHERE station_id IS NOT NULL AND ghcn_id IS NOT NULL
), edges AS (
  SELECT a, b FROM pairs
  UNION SELECT b, a FROM pairs
  UNION SELECT from_feed || ':' || from_id, to_feed || ':' || to_id FROM distances WHERE km <= 1
), nodes AS (
  SELECT a AS node FROM edges
  UNION SELECT 'synoptic:' || station_id FROM synoptic_meta
  UNION SELECT 'ghcnd:' || ghcn_id FROM ghcnd_meta
), reach(node, member) AS (
  SELECT node, node FROM nodes UNION SELECT node, b FROM reach JOIN edges ON a = member
)
SELECT split_part(node, ':', 1) AS feed, node[strpos(node, ':') + 1:] AS source_id,
       min(member) AS group_id, count(*) AS group_size
FROM reach
GROUP BY node
