-- The directions in all route configurations.
-- uses: direction_entries
SELECT response_id, direction_index, fetched_at,
       direction ->> 'tag' AS tag, direction ->> 'title' AS title,
       direction ->> 'name' AS direction_name, route_tag,
       direction ->> 'branch' AS branch, agency_tag
FROM direction_entries
