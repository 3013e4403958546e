-- The time from each stop to the next.
-- uses: stop_visits
WITH calls AS (
    FROM stop_visits
    WHERE stop_tag IS NOT NULL AND stop_order IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, direction_tag, trip_id, stop_order ORDER BY stop_tag, stop_key
    ) = 1
)
SELECT vehicle_id, direction_tag, trip_id, a.stop_order,
       a.stop_tag AS stop_tag1, b.stop_tag AS stop_tag2, a.visit_time AS depart_time,
       date_sub('second', a.visit_time, b.visit_time) AS travel_s
FROM calls a JOIN calls b USING (vehicle_id, direction_tag, trip_id)
WHERE b.stop_order = a.stop_order::BIGINT + 1 AND b.visit_time > a.visit_time
