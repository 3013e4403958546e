-- Vehicles and readings per route and quarter hour.
-- uses: drop_stale_readings
SELECT route_tag, time_bucket(INTERVAL 15 MINUTE, read_time) AS window_start,
       count(DISTINCT id) AS vehicles_seen, count(DISTINCT reading_key) AS reads_taken,
       max(read_time) AS last_read
FROM drop_stale_readings
WHERE route_tag IS NOT NULL
GROUP BY ALL
