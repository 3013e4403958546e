-- The trips that end between 2024-01-21 06:00 and 2024-01-30 15:00, cut from the readings
-- within three hours of that interval.
WITH vehicle_locations AS (
    FROM vehicle_locations
    WHERE read_time >= TIMESTAMP '2024-01-21 03:00:00'
      AND read_time < TIMESTAMP '2024-01-30 18:00:00'
)
SELECT * FROM ({trip_readings})
QUALIFY max(read_time) OVER (PARTITION BY vehicle_id, trip_id)
    BETWEEN TIMESTAMP '2024-01-21 06:00:00' AND TIMESTAMP '2024-01-30 14:59:59.999999'
