-- Stop times over nothing but what the feed holds.
-- uses: dedupe_readings, loaded_directions, loaded_stops
WITH vehicle_locations AS (FROM dedupe_readings),
     directions AS (FROM loaded_directions),
     stops AS (FROM loaded_stops)
FROM ({predict_stop_times})
