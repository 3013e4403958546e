-- The stops on the directions of the agency's routes.
-- uses: the_agency
SELECT r.title AS route, r.tag AS route_tag, d.title AS direction, d.tag AS direction_tag,
       d.direction_name AS heading, s.title AS stop, s.tag AS stop_tag,
       s.lat AS stop_lat, s.lon AS stop_long, s.stop_along_direction AS stop_number
FROM stops s
JOIN directions d ON d.tag = s.direction_tag
JOIN routes r ON r.tag = d.route_tag
WHERE r.agency_tag IN (FROM the_agency)
