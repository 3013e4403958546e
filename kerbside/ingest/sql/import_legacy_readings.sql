-- The readings table with real nulls, backfilled from the export.
-- uses: exported_readings
SELECT * REPLACE (
    nullif(nullif(route_tag, 'None'), 'nan') AS route_tag,
    nullif(nullif(id, 'None'), 'nan') AS id,
    nullif(nullif(direction_tag, 'None'), 'nan') AS direction_tag,
    nullif(nullif(agency_tag, 'None'), 'nan') AS agency_tag
)
FROM vehicle_locations
UNION ALL
SELECT * EXCLUDE (line_id)
FROM exported_readings ANTI JOIN vehicle_locations USING (reading_key)
WHERE reading_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reading_key ORDER BY line_id DESC) = 1
