-- Readings per direction and weekday in the week up to 2024-01-30.
WITH activity AS (
    SELECT direction_tag, strftime(read_time, '%w') AS weekday, strftime(read_time, '%a') AS day,
           count(DISTINCT id) AS vehicles_seen, count(*) AS reads_taken,
           strftime(min(read_time), '%H:%M:%S') AS min_read_time,
           strftime(max(read_time), '%H:%M:%S') AS max_read_time
    FROM vehicle_locations
    WHERE read_time >= TIMESTAMP '2024-01-23'
    GROUP BY ALL
)
SELECT route_tag, direction_tag, title AS direction_title, direction_name AS heading,
       activity.* EXCLUDE (direction_tag)
FROM activity JOIN directions ON tag = direction_tag
WHERE route_tag IN (SELECT tag FROM routes)
