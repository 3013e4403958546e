-- The validation table after loading the polls of watched vehicles.
-- uses: the_agency, validation_vehicles, drop_stale_readings
WITH loaded AS (
    SELECT * EXCLUDE (response_id, entry_index, endpoint, fetched_at)
    FROM drop_stale_readings
    WHERE endpoint = 'vehicleLocation' AND agency_tag IN (FROM the_agency) AND response_id IN (
        SELECT response_id FROM feed_responses WHERE vehicle_id IN (FROM validation_vehicles)
    )
    QUALIFY row_number() OVER (
        PARTITION BY reading_key
        ORDER BY fetched_at DESC, read_time DESC, response_id DESC, entry_index
    ) = 1
)
FROM loaded UNION ALL FROM vehicle_locations_validation ANTI JOIN loaded USING (reading_key)
