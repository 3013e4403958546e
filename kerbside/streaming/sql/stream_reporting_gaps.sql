-- Silences of ten minutes or more.
-- uses: drop_stale_readings
SELECT id AS vehicle_id, read_time AS last_read,
       lead(read_time) OVER (PARTITION BY id ORDER BY read_time) AS next_read,
       date_sub('second', read_time, coalesce(next_read, max(read_time) OVER ())) AS gap_s
FROM (SELECT DISTINCT id, read_time FROM drop_stale_readings)
QUALIFY gap_s >= 600
