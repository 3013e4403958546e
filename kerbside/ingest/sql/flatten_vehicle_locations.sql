-- The readings in all vehicle polls and route snapshots.
-- uses: well_formed_responses
WITH reports AS (
    SELECT *, vehicle ->> 'id' AS id,
           TRY_CAST(regexp_extract(vehicle ->> 'secsSinceReport', '^[+-]?\d+$') AS INT) AS age,
           date_trunc('second', fetched_at) - to_seconds(age) AS read_time,
           TRY_CAST(vehicle ->> 'lat' AS DOUBLE) AS lat,
           TRY_CAST(vehicle ->> 'lon' AS DOUBLE) AS lon
    FROM well_formed_responses,
         unnest(CASE json_type(payload, '$.vehicle')
             WHEN 'ARRAY' THEN payload -> '$.vehicle[*]'
             WHEN 'OBJECT' THEN [payload -> '$.vehicle']
         END) WITH ORDINALITY AS entries (vehicle, n)
    WHERE endpoint IN ('vehicleLocation', 'vehicleLocations')
)
SELECT response_id, (n - 1)::INT AS entry_index, endpoint, fetched_at,
       id || '_' || strftime(read_time, '%Y-%m-%d %H:%M') AS reading_key,
       vehicle ->> 'routeTag' AS route_tag,
       CASE vehicle ->> 'predictable' WHEN 'true' THEN true WHEN 'false' THEN false END
           AS predictable,
       TRY_CAST(regexp_extract(vehicle ->> 'heading', '^[+-]?\d+$') AS INT) AS heading,
       TRY_CAST(regexp_extract(vehicle ->> 'speedKmHr', '^[+-]?\d+$') AS INT) AS speed_kmhr,
       if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon,
       id, vehicle ->> 'dirTag' AS direction_tag, agency_tag, read_time,
       json_type(payload, '$.vehicle') = 'OBJECT' AND age >= 1800 AS stale
FROM reports
WHERE id IS NOT NULL AND age IS NOT NULL
