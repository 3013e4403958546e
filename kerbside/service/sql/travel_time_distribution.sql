-- Travel-time statistics per link, kind of day and hour.
-- uses: leg_travel_times
SELECT stop_tag1, stop_tag2, if(isodow(depart_time) > 5, 'weekend', 'weekday') AS day_type,
       hour(depart_time)::INT AS hour, count(*) AS legs,
       avg(travel_s) AS mean_s, stddev_samp(travel_s) AS stddev_s,
       min(travel_s) AS min_s, max(travel_s) AS max_s,
       list_sort(list(travel_s))[ceil(0.5 * count(*))::INT] AS p50_s,
       list_sort(list(travel_s))[ceil(0.9 * count(*))::INT] AS p90_s
FROM leg_travel_times
GROUP BY ALL
