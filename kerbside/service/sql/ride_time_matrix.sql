-- Ride times between the stops of each direction.
-- uses: stop_visits
SELECT direction_tag, from_stop_key, to_stop_key, count(*) AS rides, avg(ride_s) AS mean_s,
       list_sort(list(ride_s))[ceil(0.5 * count(*))::INT] AS p50_s,
       list_sort(list(ride_s))[ceil(0.9 * count(*))::INT] AS p90_s
FROM (
    SELECT direction_tag, a.stop_key AS from_stop_key, b.stop_key AS to_stop_key,
           date_sub('second', a.visit_time, b.visit_time) AS ride_s
    FROM stop_visits a JOIN stop_visits b USING (vehicle_id, direction_tag, trip_id)
    WHERE b.stop_order > a.stop_order AND b.visit_time > a.visit_time
)
GROUP BY ALL
