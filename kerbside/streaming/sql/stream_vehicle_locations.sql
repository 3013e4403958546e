-- Both readings tables, as the batch loads leave them.
-- uses: load_vehicle_locations, load_validation_locations
SELECT 'vehicle_locations' AS target_table, * FROM load_vehicle_locations
UNION ALL
SELECT 'vehicle_locations_validation', * FROM load_validation_locations
