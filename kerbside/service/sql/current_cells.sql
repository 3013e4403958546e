-- The calls in each route's latest timetable.
FROM (
    FROM schedules
    WHERE route_tag IS NOT NULL
    QUALIFY last_extracted = max(last_extracted) OVER (PARTITION BY route_tag)
)
WHERE stop_tag IS NOT NULL AND epoch_time >= 0 AND epoch_time < 172800000
