-- Readings more than 200 m from every segment of their direction.
-- uses: transit_graph, normalize_stop_nodes
WITH segments AS (
    SELECT r.reading_key, r.id AS vehicle_id, r.direction_tag, r.read_time,
           6373000 * radians(a.lon - r.lon) * cos(radians(r.lat)) AS x,
           6373000 * radians(a.lat - r.lat) AS y,
           6373000 * radians(b.lon - a.lon) * cos(radians(r.lat)) AS dx,
           6373000 * radians(b.lat - a.lat) AS dy,
           least(1, greatest(0, -(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0))) AS t
    FROM vehicle_locations r
    JOIN transit_graph USING (direction_tag)
    JOIN normalize_stop_nodes a ON a.stop_tag = stop_tag1 AND a.lat IS NOT NULL
    JOIN normalize_stop_nodes b ON b.stop_tag = stop_tag2 AND b.lat IS NOT NULL
    WHERE abs(r.lat) <= 90 AND abs(r.lon) <= 180
)
SELECT reading_key, vehicle_id, direction_tag, read_time,
       min(sqrt((x + t * dx) ** 2 + (y + t * dy) ** 2)) AS offset_meters
FROM segments
GROUP BY ALL
HAVING offset_meters > 200
