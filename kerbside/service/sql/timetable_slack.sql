-- Allowed and needed time between successive timed stops.
-- uses: visit_delays
WITH runs AS (
    SELECT direction_tag, stop_tag AS stop_tag1, lead(stop_tag) OVER along AS stop_tag2,
           CASE WHEN hour(due) BETWEEN 6 AND 9 THEN 'am_peak'
                WHEN hour(due) BETWEEN 10 AND 14 THEN 'midday'
                WHEN hour(due) BETWEEN 15 AND 18 THEN 'pm_peak'
                ELSE 'off_peak' END AS period,
           date_sub('second', visit_time, lead(visit_time) OVER along) AS took_s,
           date_sub('second', due, lead(due) OVER along) AS allowed_s
    FROM visit_delays
    WHERE stop_order IS NOT NULL
    WINDOW along AS (PARTITION BY vehicle_id, direction_tag, trip_id ORDER BY stop_order, stop_key)
)
SELECT direction_tag, stop_tag1, stop_tag2, period, count(*) AS runs,
       quantile_disc(allowed_s, 0.5) AS scheduled_s,
       quantile_disc(took_s, 0.5) AS typical_s,
       list_sort(list(took_s))[ceil(0.85 * count(*))::INT] AS needed_s,
       scheduled_s - needed_s AS slack_s
FROM runs
WHERE took_s > 0 AND allowed_s > 0
GROUP BY direction_tag, stop_tag1, stop_tag2, period
