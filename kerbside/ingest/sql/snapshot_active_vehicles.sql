-- The vehicles table after loading the route snapshots.
-- uses: the_agency, drop_stale_readings
WITH sighted AS (
    SELECT id, read_time AS last_seen_active, agency_tag
    FROM drop_stale_readings
    WHERE response_id IN (
        SELECT response_id FROM feed_responses
        WHERE endpoint = 'vehicleLocations' AND agency_tag IN (FROM the_agency)
          AND route_tag IN (SELECT tag FROM routes WHERE agency_tag IN (FROM the_agency))
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, read_time DESC) = 1
)
FROM sighted UNION ALL FROM vehicles ANTI JOIN sighted USING (id)
