-- Every direction with its stops.
SELECT d.tag AS direction_tag, s.tag AS stop_tag, lat, lon, stop_along_direction AS stop_order
FROM directions d LEFT JOIN stops s ON s.direction_tag = d.tag
