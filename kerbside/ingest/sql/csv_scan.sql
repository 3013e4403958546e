-- The readings in the CSV export.
-- uses: exported_readings
SELECT * EXCLUDE (line_id) FROM exported_readings
