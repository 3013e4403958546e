-- The connections of a folder that holds no stored ones.
-- uses: stop_connections
FROM stop_connections
