-- Each reading's direction before and after repair from its neighbours.
WITH tagged AS (
    SELECT reading_key, id AS vehicle_id, read_time,
           nullif(nullif(direction_tag, 'None'), 'nan') AS original_tag
    FROM vehicle_locations
    WHERE id IS NOT NULL AND read_time IS NOT NULL
),
framed AS (
    SELECT *, list(original_tag) OVER (
        PARTITION BY vehicle_id ORDER BY read_time, reading_key
        ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
    ) AS around
    FROM tagged
)
SELECT * EXCLUDE (around),
       if(len(around) = 3 AND around[1] IS NOT DISTINCT FROM around[3], around[1], original_tag)
           AS direction_tag,
       direction_tag IS DISTINCT FROM original_tag AS changed
FROM framed
