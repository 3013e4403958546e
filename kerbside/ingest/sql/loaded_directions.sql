-- The directions that a load writes.
-- uses: the_agency, listed_routes, flatten_directions
SELECT * EXCLUDE (response_id, direction_index, fetched_at)
FROM flatten_directions
WHERE agency_tag IN (FROM the_agency) AND route_tag IN (SELECT tag FROM listed_routes)
QUALIFY row_number() OVER (
    PARTITION BY tag ORDER BY fetched_at DESC, response_id DESC, direction_index
) = 1
