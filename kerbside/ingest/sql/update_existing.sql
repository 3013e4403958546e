-- The readings table after correcting positions and times from the validation table.
SELECT t.* REPLACE (
           if(isnan(b.lat), NULL, b.lat) AS lat,
           if(isnan(b.lon), NULL, b.lon) AS lon,
           b.read_time AS read_time
       ),
       true AS updated
FROM vehicle_locations t JOIN vehicle_locations_validation b USING (reading_key)
UNION ALL
SELECT *, false FROM vehicle_locations ANTI JOIN vehicle_locations_validation USING (reading_key)
