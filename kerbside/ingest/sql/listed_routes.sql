-- The winning route-list entry of each of the agency's routes.
-- uses: the_agency, flatten_route_list
SELECT * EXCLUDE (response_id, entry_index, fetched_at)
FROM flatten_route_list
WHERE agency_tag IN (FROM the_agency)
QUALIFY row_number() OVER (
    PARTITION BY tag ORDER BY fetched_at DESC, response_id DESC, entry_index
) = 1
