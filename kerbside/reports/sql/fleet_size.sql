-- The number of vehicles; ids are unique.
SELECT count(*) AS fleet_size FROM vehicles
