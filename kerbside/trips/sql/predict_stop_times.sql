-- When each track passed each stop, by ranking every reading against every stop.
-- uses: track_points
WITH nearest AS (
    SELECT vehicle_id, direction_tag, trip_id, stop_key, s.tag AS stop_tag, s.lat, s.lon,
           stop_along_direction AS stop_order, seconds,
           abs(p.lat - s.lat) + abs(p.lon - s.lon) AS d
    FROM track_points p JOIN stops s USING (direction_tag)
    WHERE abs(s.lat) <= 90 AND abs(s.lon) <= 180 AND direction_tag IN (SELECT tag FROM directions)
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, direction_tag, trip_id, stop_key ORDER BY d, seconds
    ) <= 3
),
estimates AS (
    SELECT * EXCLUDE (seconds, d),
           coalesce(avg(seconds) FILTER (d = 0), sum(seconds / d) / sum(1 / d))
               AS seconds_into_trip,
           min(d) AS nearest_d
    FROM nearest
    GROUP BY ALL
)
SELECT * EXCLUDE (nearest_d),
       trip_id + to_seconds(floor(seconds_into_trip + 0.500001)) AS visit_time, nearest_d
FROM estimates
