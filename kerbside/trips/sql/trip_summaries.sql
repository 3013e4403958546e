-- One row per trip.
-- uses: trip_readings
WITH steps AS (
    SELECT *, lag(struct_pack(lat, lon)) OVER (
        PARTITION BY vehicle_id, trip_id ORDER BY read_time, direction_tag, lat, lon
    ) AS p
    FROM trip_readings
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
),
driven AS (
    SELECT vehicle_id, trip_id,
           sum(2 * 6373000 * asin(sqrt(
               sin(radians(lat - p.lat) / 2) ** 2
               + cos(radians(p.lat)) * cos(radians(lat)) * sin(radians(lon - p.lon) / 2) ** 2
           ))) AS metres
    FROM steps
    GROUP BY ALL
),
trips AS (
    SELECT vehicle_id, trip_id,
           first(direction_tag ORDER BY read_time, direction_tag) AS direction_tag,
           count(DISTINCT direction_tag) AS direction_count,
           max(read_time) AS trip_end,
           date_sub('second', trip_id, max(read_time)) AS duration_s,
           count(*) AS readings
    FROM trip_readings
    GROUP BY vehicle_id, trip_id
)
SELECT trips.*, coalesce(metres, 0) AS distance_meters,
       date_sub('second', trip_end, lead(trip_id) OVER (PARTITION BY vehicle_id ORDER BY trip_id))
           AS layover_s
FROM trips LEFT JOIN driven USING (vehicle_id, trip_id)
