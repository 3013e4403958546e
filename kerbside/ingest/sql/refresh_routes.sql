-- The routes table after loading route lists and configurations.
-- uses: the_agency, listed_routes, flatten_route_bounds
WITH configured AS (
    SELECT * EXCLUDE (response_id, fetched_at)
    FROM flatten_route_bounds SEMI JOIN listed_routes USING (tag)
    WHERE agency_tag IN (FROM the_agency)
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY fetched_at DESC, response_id DESC) = 1
)
FROM configured
UNION ALL FROM listed_routes ANTI JOIN configured USING (tag)
UNION ALL FROM routes ANTI JOIN listed_routes USING (tag)
