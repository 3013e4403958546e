-- Rows checked and failed per integrity check. A null verdict means not checked.
WITH verdicts (check_name, passed) AS (
    SELECT 'direction_route', route_tag IN (SELECT tag FROM routes)
    FROM directions WHERE route_tag NOT IN ('None', 'nan')
    UNION ALL
    SELECT 'stop_direction', direction_tag IN (SELECT tag FROM directions)
    FROM stops WHERE direction_tag NOT IN ('None', 'nan')
    UNION ALL
    SELECT 'schedule_stop', stop_tag IN (SELECT tag FROM stops WHERE tag IS NOT NULL)
    FROM schedules WHERE stop_tag NOT IN ('None', 'nan')
    UNION ALL
    SELECT 'reading_route', route_tag IN (SELECT tag FROM routes)
    FROM vehicle_locations WHERE route_tag NOT IN ('None', 'nan')
    UNION ALL
    SELECT 'reading_direction', direction_tag IN (SELECT tag FROM directions)
    FROM vehicle_locations WHERE direction_tag NOT IN ('None', 'nan')
    UNION ALL
    SELECT 'reading_vehicle', id IN (SELECT id FROM vehicles)
    FROM vehicle_locations WHERE id NOT IN ('None', 'nan')
    UNION ALL
    SELECT 'reading_key', reading_key = id || '_' || strftime(read_time, '%Y-%m-%d %H:%M')
    FROM vehicle_locations
    UNION ALL
    SELECT 'reading_bounds', lat BETWEEN latmin AND latmax AND lon BETWEEN lonmin AND lonmax
    FROM vehicle_locations JOIN routes ON tag = route_tag
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
      AND isfinite(latmin) AND isfinite(latmax) AND isfinite(lonmin) AND isfinite(lonmax)
    UNION ALL
    SELECT unnest(['direction_route', 'stop_direction', 'schedule_stop', 'reading_route',
                   'reading_direction', 'reading_vehicle', 'reading_key', 'reading_bounds']), NULL
)
SELECT check_name, count(passed) AS rows_checked, count(*) FILTER (NOT passed) AS rows_failed
FROM verdicts
GROUP BY check_name
