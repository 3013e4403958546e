-- Punctuality per route and day.
-- uses: visit_delays
SELECT route_tag, visit_time::DATE AS visit_date, count(*) AS visits,
       count(*) FILTER (delay < -60) AS early,
       count(*) FILTER (delay BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (delay > 300) AS late, avg(delay) AS mean_delay_s
FROM visit_delays
GROUP BY ALL
