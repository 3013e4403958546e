-- The readings that start a trip.
-- uses: repair_direction_tags
SELECT *, (row_number() OVER (PARTITION BY vehicle_id ORDER BY read_time, reading_key))::INT
           AS trip_number
FROM (
    SELECT reading_key, vehicle_id, direction_tag, read_time,
           date_sub('second', lag(read_time) OVER same_direction, read_time) AS sec_to_prev
    FROM repair_direction_tags
    WHERE direction_tag IS NOT NULL
    WINDOW same_direction AS (
        PARTITION BY vehicle_id, direction_tag ORDER BY read_time, reading_key
    )
)
WHERE coalesce(sec_to_prev >= 600, true)
