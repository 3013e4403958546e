-- When each direction's trips start.
-- uses: trip_summaries
SELECT *, CASE WHEN route_tag IS NOT NULL
          THEN trips / nullif(sum(trips) OVER (PARTITION BY route_tag), 0) END AS route_share
FROM (
    SELECT tag AS direction_tag, route_tag, count(trip_id) AS trips,
           count(DISTINCT trip_id::DATE) AS active_days,
           count(*) FILTER (hour(trip_id) < 6) AS early_trips,
           count(*) FILTER (isodow(trip_id) <= 5 AND hour(trip_id) IN (6, 7, 8, 9, 15, 16, 17, 18))
               AS rush_trips
    FROM directions LEFT JOIN trip_summaries ON tag = direction_tag
    GROUP BY tag, route_tag
)
