-- The readings of all trips, each under its vehicle's latest start.
-- uses: repair_direction_tags, trip_starts
SELECT DISTINCT r.vehicle_id, r.direction_tag, v.lat, v.lon, r.read_time, s.read_time AS trip_id
FROM repair_direction_tags r
JOIN vehicle_locations v USING (reading_key)
ASOF JOIN trip_starts s ON s.vehicle_id = r.vehicle_id AND s.read_time <= r.read_time
WHERE r.direction_tag IS NOT NULL
QUALIFY max(r.read_time) OVER (PARTITION BY r.vehicle_id, s.read_time) > s.read_time
