-- Size and recent activity of each route of agency :agency, counting readings from :since on.
WITH direction_counts AS (
    SELECT route_tag, count(*) AS directions
    FROM directions
    GROUP BY route_tag
),
stop_counts AS (
    SELECT route_tag, count(DISTINCT tag) AS stops
    FROM stops
    GROUP BY route_tag
),
activity AS (
    SELECT route_tag, count(*) AS readings, max(read_time) AS last_read
    FROM vehicle_locations
    WHERE read_time >= :since
    GROUP BY route_tag
)
SELECT
    routes.tag AS route_tag,
    routes.title AS route_title,
    coalesce(direction_counts.directions, 0) AS direction_count,
    coalesce(stop_counts.stops, 0) AS stop_count,
    coalesce(activity.readings, 0) AS reads_taken,
    activity.last_read
FROM routes
LEFT JOIN direction_counts ON direction_counts.route_tag = routes.tag
LEFT JOIN stop_counts ON stop_counts.route_tag = routes.tag
LEFT JOIN activity ON activity.route_tag = routes.tag
WHERE routes.agency_tag = :agency
