-- The polled readings that are not stale.
-- uses: flatten_vehicle_locations
SELECT * EXCLUDE (stale) FROM flatten_vehicle_locations WHERE NOT stale
