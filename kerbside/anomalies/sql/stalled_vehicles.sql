-- Spells of ten minutes or more at exactly one position.
WITH marked AS (
    SELECT *, lat <> lag(lat) OVER in_order OR lon <> lag(lon) OVER in_order
              OR read_time >= lag(read_time) OVER in_order + INTERVAL 600 SECOND AS opens
    FROM vehicle_locations
    WHERE id IS NOT NULL AND read_time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
      AND direction_tag NOT IN ('None', 'nan')
    WINDOW in_order AS (PARTITION BY id ORDER BY read_time, reading_key)
),
numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY read_time, reading_key) AS spell
    FROM marked
)
SELECT id AS vehicle_id, min(read_time) AS start_time, max(read_time) AS end_time,
       date_sub('second', min(read_time), max(read_time)) AS duration_s, count(*) AS readings,
       min(lat) AS lat, min(lon) AS lon,
       first(direction_tag ORDER BY read_time, reading_key) AS direction_tag
FROM numbered
GROUP BY id, spell
HAVING duration_s >= 600
