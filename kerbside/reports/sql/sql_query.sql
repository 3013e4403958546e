-- Size and activity of each of the agency's routes.
SELECT r.tag AS route_tag, r.title AS route_title,
       (SELECT count(*) FROM directions d WHERE d.route_tag = r.tag) AS direction_count,
       (SELECT count(DISTINCT s.tag) FROM stops s WHERE s.route_tag = r.tag) AS stop_count,
       count(v.read_time) AS reads_taken, max(v.read_time) AS last_read
FROM routes r
LEFT JOIN vehicle_locations v ON v.route_tag = r.tag AND v.read_time >= TIMESTAMP '2024-01-21'
WHERE r.agency_tag = 'orvale'
GROUP BY r.tag, r.title
