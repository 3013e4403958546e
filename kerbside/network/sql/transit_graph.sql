-- Ride and walk edges, one per key.
-- uses: direction_edges, connection_edges
FROM (FROM direction_edges UNION ALL FROM connection_edges)
QUALIFY row_number() OVER (
    PARTITION BY edge_key ORDER BY is_connection NULLS LAST, stop_tag1, stop_tag2
) = 1
