-- The stops that a load writes.
-- uses: the_agency, listed_routes, flatten_stops
SELECT * EXCLUDE (response_id, direction_index, fetched_at)
FROM flatten_stops
WHERE agency_tag IN (FROM the_agency) AND route_tag IN (SELECT tag FROM listed_routes)
QUALIFY row_number() OVER (
    PARTITION BY stop_key
    ORDER BY fetched_at DESC, response_id DESC, direction_index, stop_along_direction
) = 1
