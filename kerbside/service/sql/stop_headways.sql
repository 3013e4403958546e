-- Gaps between vehicles per stop and hour.
-- uses: stop_visits
SELECT stop_key, hour(visit_time)::INT AS hour, direction_tag, count(*) AS headways,
       avg(gap) AS mean_headway_s, count(*) FILTER (gap < 120) AS bunched,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_s
FROM (
    SELECT *, date_sub('second', lag(visit_time) OVER at_stop, visit_time) AS gap
    FROM stop_visits
    WINDOW at_stop AS (PARTITION BY stop_key ORDER BY visit_time)
)
WHERE gap <= 3600
GROUP BY ALL
