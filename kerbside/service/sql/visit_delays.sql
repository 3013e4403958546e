-- Each visit with its nearest due time, the timetable being laid out over every date that matters.
-- uses: stop_visits, current_cells
WITH service_dates AS (
    SELECT DISTINCT visit_time::DATE + shift AS service_date,
           CASE isodow(service_date) WHEN 6 THEN 'sat' WHEN 7 THEN 'sun' ELSE 'wkd' END
               AS service_class
    FROM stop_visits, unnest([-3, -2, -1, 0, 1]) AS shifts (shift)
),
due_times AS (
    SELECT route_tag, direction_name, stop_tag, service_date + to_milliseconds(epoch_time) AS due
    FROM current_cells JOIN service_dates USING (service_class)
)
SELECT v.*, route_tag, due, epoch(visit_time - due) AS delay
FROM stop_visits v
JOIN directions d ON d.tag = v.direction_tag
JOIN due_times USING (route_tag, direction_name, stop_tag)
WHERE abs(delay) <= 1800
QUALIFY row_number() OVER (PARTITION BY vehicle_id, trip_id, stop_key ORDER BY abs(delay), due) = 1
