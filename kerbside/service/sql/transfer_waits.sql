-- Waits when changing routes.
-- uses: stop_visits, stop_connections
WITH calls AS (
    SELECT stop_key, stop_tag, route_tag, visit_time
    FROM stop_visits JOIN directions ON tag = direction_tag
),
served AS (SELECT DISTINCT stop_key, stop_tag, route_tag FROM calls),
walks AS (SELECT stop1, stop2 FROM stop_connections UNION SELECT stop_tag, stop_tag FROM served),
within_reach AS MATERIALIZED (
    SELECT stop1 AS stop_tag, stop_key AS to_stop_key, route_tag AS to_route
    FROM walks JOIN served ON stop2 = stop_tag
),
changes AS (
    SELECT stop_key AS from_stop_key, to_stop_key, visit_time AS arrival,
           visit_time + INTERVAL 120 SECOND AS ready
    FROM calls JOIN within_reach USING (stop_tag)
    WHERE route_tag <> to_route
),
waits AS (
    SELECT from_stop_key, to_stop_key, date_sub('second', arrival, visit_time) AS wait_s
    FROM changes ASOF LEFT JOIN calls ON to_stop_key = stop_key AND ready <= visit_time
)
SELECT from_stop_key, to_stop_key, count(*) AS arrivals,
       count(*) FILTER (wait_s <= 1800) AS caught,
       avg(wait_s) FILTER (wait_s <= 1800) AS mean_wait_s,
       max(wait_s) FILTER (wait_s <= 1800) AS max_wait_s
FROM waits
GROUP BY ALL
HAVING caught > 0
