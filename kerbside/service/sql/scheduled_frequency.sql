-- The span of service and the longest gap at each timed stop.
-- uses: current_cells
SELECT * EXCLUDE (times), len(times) AS departures, times[1] AS first_ms, times[-1] AS last_ms,
       list_max(list_transform(times[2:], lambda t, i: t - times[i])) AS max_gap_ms
FROM (
    SELECT route_tag, service_class, direction_name, stop_tag,
           list_sort(list(DISTINCT epoch_time)) AS times
    FROM current_cells
    GROUP BY ALL
)
