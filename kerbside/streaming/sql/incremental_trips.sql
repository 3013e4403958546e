-- The trips that end on each closed day. Prefixing keys and ids with the day keeps each day's
-- padded readings apart while they are cut.
WITH closed_days AS (
    SELECT DISTINCT read_time::DATE AS day
    FROM vehicle_locations
    WHERE day + INTERVAL 27 HOUR <= (SELECT max(read_time) FROM vehicle_locations)
),
vehicle_locations AS (
    SELECT r.* REPLACE (day || reading_key AS reading_key, day || id AS id)
    FROM vehicle_locations r
    JOIN closed_days ON read_time >= day - INTERVAL 3 HOUR AND read_time < day + INTERVAL 27 HOUR
)
SELECT t.vehicle_id[:10]::TIMESTAMP AS interval_start, t.* REPLACE (t.vehicle_id[11:] AS vehicle_id)
FROM ({trip_readings}) t
QUALIFY (max(read_time) OVER (PARTITION BY t.vehicle_id, trip_id))::DATE = interval_start
