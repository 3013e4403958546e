-- The vehicles table, as the batch load leaves it.
-- uses: snapshot_active_vehicles
FROM snapshot_active_vehicles
