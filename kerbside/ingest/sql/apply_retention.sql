-- The readings that seven days of retention keep on 2024-01-30.
FROM vehicle_locations WHERE read_time IS NULL OR read_time >= TIMESTAMP '2024-01-24'
