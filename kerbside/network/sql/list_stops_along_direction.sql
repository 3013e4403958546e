-- The itinerary of every direction of a known route.
SELECT r.tag AS route_tag, r.title AS route_title, d.tag AS direction_tag,
       d.title AS direction_title, d.direction_name AS heading, s.tag AS stop_tag,
       s.lat AS stop_lat, s.lon AS stop_lon, s.title AS stop_title,
       s.stop_along_direction AS stop_order
FROM directions d
JOIN routes r ON r.tag = d.route_tag
LEFT JOIN stops s ON s.direction_tag = d.tag AND s.route_tag = d.route_tag
