-- The loaded readings of the last seven days, and the trips and stop times of each closed hour.
-- Prefixing keys and ids with the hour keeps each hour's padded readings apart while they are cut.
-- uses: load_vehicle_locations
WITH clock AS (
    SELECT max(fetched_at) AS now, now::DATE - INTERVAL 6 DAY AS cutoff FROM feed_responses
),
kept AS MATERIALIZED (
    SELECT r.* FROM load_vehicle_locations r, clock WHERE (read_time < cutoff) IS NOT TRUE
),
closed_hours AS (
    SELECT unnest(generate_series(cutoff + INTERVAL 3 HOUR, now - INTERVAL 4 HOUR, INTERVAL 1 HOUR))
        AS hour
    FROM clock
),
vehicle_locations AS MATERIALIZED (
    SELECT r.* REPLACE (hour || reading_key AS reading_key, hour || id AS id)
    FROM kept r
    JOIN closed_hours ON read_time >= hour - INTERVAL 3 HOUR AND read_time < hour + INTERVAL 4 HOUR
),
ending AS MATERIALIZED (
    FROM ({trip_readings})
    QUALIFY date_trunc('hour', max(read_time) OVER (PARTITION BY vehicle_id, trip_id))
        = vehicle_id[:19]::TIMESTAMP
)
SELECT 'vehicle_locations' AS target_table, NULL::TIMESTAMP AS interval_start, reading_key,
       id AS vehicle_id, direction_tag, NULL::TIMESTAMP AS trip_id, NULL::TEXT AS stop_key,
       lat, lon, read_time
FROM kept
UNION ALL
SELECT 'trips', vehicle_id[:19]::TIMESTAMP, NULL, vehicle_id[20:], direction_tag, trip_id, NULL,
       lat, lon, read_time
FROM ending
UNION ALL
SELECT 'stop_times', vehicle_id[:19]::TIMESTAMP, NULL, vehicle_id[20:], direction_tag, trip_id,
       stop_key, lat, lon, visit_time
FROM ({predict_stop_times}) SEMI JOIN ending USING (vehicle_id, trip_id)
