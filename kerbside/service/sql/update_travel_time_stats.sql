-- The travel-time histograms, computed over all legs at once.
-- uses: leg_travel_times
SELECT stop_tag1, stop_tag2, hour(depart_time)::INT AS hour, travel_s // 15 * 15 AS bin_start_s,
       count(*) AS legs, sum(travel_s)::BIGINT AS total_s,
       min(depart_time::DATE) AS first_date, max(depart_time::DATE) AS last_date
FROM leg_travel_times
GROUP BY ALL
