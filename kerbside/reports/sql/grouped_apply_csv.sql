-- Each vehicle's coverage in the CSV export.
-- uses: csv_scan
SELECT id, count(*) AS readings, min(read_time) AS first_read, max(read_time) AS last_read,
       max(gap_s) AS longest_gap_s, median(speed_kmhr::DOUBLE) AS median_speed
FROM (
    SELECT *, date_sub('second', lag(read_time) OVER in_order, read_time) AS gap_s
    FROM csv_scan
    WHERE id IS NOT NULL AND read_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY id ORDER BY read_time)
)
GROUP BY id
