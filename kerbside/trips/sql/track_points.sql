-- The placed readings of the tracks that have at least three.
-- uses: trip_readings
SELECT *, epoch(read_time - trip_id) AS seconds
FROM trip_readings
WHERE abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY count(*) OVER (PARTITION BY vehicle_id, direction_tag, trip_id) >= 3
