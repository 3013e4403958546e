-- Fleet use per route and day, counting the trips under way at each start.
-- uses: trip_summaries
WITH routed AS (
    SELECT t.*, route_tag
    FROM trip_summaries t JOIN directions ON tag = direction_tag
    WHERE route_tag IS NOT NULL
),
starts AS (
    SELECT a.route_tag, a.vehicle_id, a.trip_id, a.duration_s, count(*) AS under_way
    FROM routed a
    JOIN routed b ON b.route_tag = a.route_tag AND a.trip_id BETWEEN b.trip_id AND b.trip_end
    GROUP BY ALL
)
SELECT route_tag, trip_id::DATE AS service_date, count(*) AS trips,
       count(DISTINCT vehicle_id) AS vehicles_used, sum(duration_s)::BIGINT AS service_s,
       max(under_way) AS peak_vehicles, first(trip_id ORDER BY under_way DESC, trip_id) AS peak_time
FROM starts
GROUP BY ALL
