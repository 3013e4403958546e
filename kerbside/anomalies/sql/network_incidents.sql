-- Runs of slow legs on one direction.
-- uses: slow_leg_anomalies
WITH marked AS (
    SELECT *, depart_time > lag(depart_time) OVER in_order + INTERVAL 1800 SECOND AS opens
    FROM slow_leg_anomalies
    WINDOW in_order AS (PARTITION BY direction_tag ORDER BY depart_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY direction_tag ORDER BY depart_time) AS run
    FROM marked
)
SELECT direction_tag, min(depart_time) AS start_time,
       max(depart_time + to_seconds(travel_s)) AS end_time, count(*) AS slow_legs,
       count(DISTINCT vehicle_id) AS vehicles_hit, min(stop_order) AS first_stop_order,
       max(stop_order) AS last_stop_order, sum(excess_s)::BIGINT AS lost_s
FROM numbered
GROUP BY direction_tag, run
HAVING count(*) >= 2
