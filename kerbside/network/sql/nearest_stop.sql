-- The nearest stop within 100 m, which is less than 0.001 degrees of latitude.
-- uses: normalize_stop_nodes
WITH placed AS (FROM vehicle_locations WHERE abs(lat) <= 90 AND abs(lon) <= 180),
near AS (
    SELECT reading_key, stop_tag, node,
           2 * 6373000 * asin(sqrt(
               sin(radians(s.lat - r.lat) / 2) ** 2
               + cos(radians(r.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - r.lon) / 2) ** 2
           )) AS distance_meters
    FROM placed r JOIN normalize_stop_nodes s ON s.lat BETWEEN r.lat - 0.001 AND r.lat + 0.001
    WHERE distance_meters <= 100
    QUALIFY row_number() OVER (PARTITION BY reading_key ORDER BY distance_meters, stop_tag) = 1
)
SELECT reading_key, stop_tag, node, distance_meters FROM placed LEFT JOIN near USING (reading_key)
