-- Pairs of stop tags within 100 m, which is less than 0.001 degrees of latitude.
-- uses: normalize_stop_nodes
SELECT a.stop_tag || '_' || b.stop_tag AS connection_key,
       a.stop_tag AS stop1, a.lat AS lat1, a.lon AS lon1,
       b.stop_tag AS stop2, b.lat AS lat2, b.lon AS lon2,
       2 * 6373000 * asin(sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
       )) AS distance_meters
FROM normalize_stop_nodes a
JOIN normalize_stop_nodes b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
WHERE a.stop_tag <> b.stop_tag AND distance_meters <= 100
