-- The readings table after merging in the polled ids, positions and times.
-- uses: dedupe_readings
SELECT reading_key, t.route_tag, t.predictable, t.heading, t.speed_kmhr, b.lat, b.lon, b.id,
       t.direction_tag, t.agency_tag, b.read_time,
       if(t.reading_key IS NULL, 'inserted', 'updated') AS outcome
FROM dedupe_readings b LEFT JOIN vehicle_locations t USING (reading_key)
UNION ALL
SELECT *, 'kept' FROM vehicle_locations ANTI JOIN dedupe_readings USING (reading_key)
