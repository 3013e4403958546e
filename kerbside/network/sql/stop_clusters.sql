-- Each placed tag with the tags that it can walk to.
-- uses: normalize_stop_nodes, stop_connections
WITH RECURSIVE walkable (stop_tag, other) AS (
    SELECT stop_tag, stop_tag FROM normalize_stop_nodes WHERE lat IS NOT NULL
    UNION
    SELECT stop_tag, stop2 FROM walkable JOIN stop_connections ON stop1 = other
)
SELECT stop_tag, min(other) AS cluster_id, count(*) AS cluster_size FROM walkable GROUP BY stop_tag
