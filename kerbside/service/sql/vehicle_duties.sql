-- Each vehicle's working day.
-- uses: trip_summaries
SELECT *, service_s / nullif(date_sub('second', first_start, last_end), 0) AS utilisation
FROM (
    SELECT vehicle_id, trip_id::DATE AS service_date,
           min(trip_id) AS first_start, max(trip_end) AS last_end,
           count(*) AS trips, count(DISTINCT route_tag) AS routes,
           sum(duration_s)::BIGINT AS service_s,
           coalesce(sum(layover_s) FILTER (layover_s <= 1800), 0)::BIGINT AS layover_s
    FROM trip_summaries LEFT JOIN directions ON tag = direction_tag
    GROUP BY ALL
)
