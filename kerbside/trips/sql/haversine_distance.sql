-- Distance, time and speed since each vehicle's previous placed reading.
SELECT reading_key, id AS vehicle_id, read_time,
       2 * 6373000 * asin(sqrt(
           sin(radians(lat - p.lat) / 2) ** 2
           + cos(radians(p.lat)) * cos(radians(lat)) * sin(radians(lon - p.lon) / 2) ** 2
       )) AS distance_meters,
       date_sub('second', p.read_time, read_time) AS elapsed_s,
       3.6 * distance_meters / nullif(elapsed_s, 0) AS implied_kmh
FROM (
    SELECT *, lag(struct_pack(lat, lon, read_time))
              OVER (PARTITION BY id ORDER BY read_time, reading_key) AS p
    FROM vehicle_locations
    WHERE id IS NOT NULL AND read_time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
)
WHERE p.read_time IS NOT NULL
