-- The edges for walking connections.
-- uses: stop_connections
SELECT connection_key AS edge_key, stop1 AS stop_tag1, stop2 AS stop_tag2,
       replace(replace(replace(stop1, '_IB', ''), '_OB', ''), '_ar', '') AS node1,
       replace(replace(replace(stop2, '_IB', ''), '_OB', ''), '_ar', '') AS node2,
       NULL::VARCHAR AS direction_tag, true AS is_connection
FROM stop_connections
