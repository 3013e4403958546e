-- The tables after set-up: the nine collected ones as they were, and two new, empty ones.
SELECT 'agencies' AS table_name, false AS created, greatest(count(*), 1) AS row_count FROM agencies
UNION ALL SELECT 'routes', false, count(*) FROM routes
UNION ALL SELECT 'directions', false, count(*) FROM directions
UNION ALL SELECT 'stops', false, count(*) FROM stops
UNION ALL SELECT 'schedules', false, count(*) FROM schedules
UNION ALL SELECT 'vehicles', false, count(*) FROM vehicles
UNION ALL SELECT 'vehicles_validation', false, count(*) FROM vehicles_validation
UNION ALL SELECT 'vehicle_locations', false, count(*) FROM vehicle_locations
UNION ALL SELECT 'vehicle_locations_validation', false, count(*) FROM vehicle_locations_validation
UNION ALL SELECT 'connections', true, 0
UNION ALL SELECT 'transit_graph', true, 0
