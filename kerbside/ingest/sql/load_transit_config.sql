-- The stops table after a load, with the loaded direction and route names.
-- uses: refresh_routes, loaded_directions, loaded_stops
WITH s AS (FROM loaded_stops UNION ALL FROM stops ANTI JOIN loaded_stops USING (stop_key)),
     d AS (FROM loaded_directions UNION ALL FROM directions ANTI JOIN loaded_directions USING (tag))
SELECT s.*, d.title AS direction_title, d.direction_name, r.title AS route_title
FROM s
LEFT JOIN d ON d.tag = s.direction_tag
LEFT JOIN refresh_routes r ON r.tag = s.route_tag
