-- Differences between the stored stops and each route's latest configuration.
-- uses: flatten_stops
WITH latest AS (
    SELECT * FROM flatten_stops
    WHERE route_tag IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY route_tag ORDER BY fetched_at DESC, response_id DESC) = 1
),
n AS (
    SELECT * FROM latest
    QUALIFY row_number() OVER (
        PARTITION BY route_tag, stop_key ORDER BY direction_index, stop_along_direction
    ) = 1
),
o AS (SELECT * FROM stops WHERE route_tag IN (SELECT route_tag FROM latest))
SELECT route_tag, stop_key,
       CASE WHEN o.stop_key IS NULL THEN 'added'
            WHEN n.stop_key IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS change_type,
       o.stop_along_direction AS old_position,
       n.stop_along_direction AS new_position,
       change_type = 'changed' AND o.title IS DISTINCT FROM n.title AS renamed,
       CASE WHEN abs(o.lat) <= 90 AND abs(o.lon) <= 180 AND abs(n.lat) <= 90 AND abs(n.lon) <= 180
       THEN 2 * 6373000 * asin(sqrt(
           sin(radians(n.lat - o.lat) / 2) ** 2
           + cos(radians(o.lat)) * cos(radians(n.lat)) * sin(radians(n.lon - o.lon) / 2) ** 2
       )) END AS moved_meters
FROM o FULL JOIN n USING (route_tag, stop_key)
WHERE change_type <> 'changed'
   OR (o.title, o.lat, o.lon, o.stop_along_direction)
      IS DISTINCT FROM (n.title, n.lat, n.lon, n.stop_along_direction)
