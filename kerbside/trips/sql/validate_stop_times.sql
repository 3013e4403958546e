-- The error of estimated passing times at the positions of validation readings.
-- uses: track_points
WITH spans AS (
    SELECT vehicle_id, direction_tag, trip_id, min(read_time) AS opens, max(read_time) AS closes
    FROM track_points
    GROUP BY ALL
),
nearest AS (
    SELECT s.vehicle_id, s.direction_tag, s.trip_id, v.reading_key, v.read_time, p.seconds,
           abs(p.lat - v.lat) + abs(p.lon - v.lon) AS d
    FROM spans s
    JOIN track_points p USING (vehicle_id, direction_tag, trip_id)
    JOIN vehicle_locations_validation v
      ON v.id = s.vehicle_id AND v.direction_tag = s.direction_tag
     AND v.read_time BETWEEN opens AND closes
    WHERE abs(v.lat) <= 90 AND abs(v.lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY s.trip_id, v.reading_key ORDER BY d, p.seconds) <= 3
),
errors AS (
    SELECT vehicle_id, direction_tag, trip_id,
           floor(coalesce(avg(seconds) FILTER (d = 0), sum(seconds / d) / sum(1 / d)) + 0.500001)
               - epoch(read_time - trip_id) AS error_s
    FROM nearest
    GROUP BY vehicle_id, direction_tag, trip_id, reading_key, read_time
)
SELECT direction_tag, count(DISTINCT (vehicle_id, trip_id)) AS trips, count(*) AS points,
       avg(error_s) AS bias_s, avg(abs(error_s)) AS mean_abs_error_s,
       list_sort(list(abs(error_s)))[ceil(0.9 * count(*))::INT] AS p90_abs_error_s
FROM errors
GROUP BY direction_tag
