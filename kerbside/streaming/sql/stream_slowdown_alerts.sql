-- Quarter hours in which a direction ran at less than half its usual speed.
-- uses: dedupe_readings
WITH usual AS (
    SELECT direction_tag, avg(speed_kmhr) AS usual_kmh
    FROM vehicle_locations
    WHERE speed_kmhr BETWEEN 0 AND 150 AND direction_tag NOT IN ('None', 'nan')
    GROUP BY ALL
)
SELECT direction_tag, time_bucket(INTERVAL 15 MINUTE, read_time) AS window_start,
       count(*) AS readings, avg(speed_kmhr) AS live_kmh, usual_kmh
FROM dedupe_readings JOIN usual USING (direction_tag)
WHERE speed_kmhr BETWEEN 0 AND 150
GROUP BY direction_tag, window_start, usual_kmh
HAVING readings >= 5 AND live_kmh < usual_kmh / 2
