-- Distinct readings per route in the week up to 2024-01-30.
SELECT route_tag, any_value(title) AS route_title, count(DISTINCT id) AS vehicles_seen,
       count(DISTINCT (direction, id, read_time)) AS reads_taken,
       count(DISTINCT direction) AS active_directions
FROM (SELECT *, nullif(nullif(direction_tag, 'None'), 'nan') AS direction FROM vehicle_locations)
JOIN routes ON tag = route_tag
WHERE read_time >= TIMESTAMP '2024-01-23'
GROUP BY route_tag
