-- Each direction's calls, described by the first catalogue entry for the stop.
-- uses: well_formed_responses, direction_entries
WITH catalogue AS (
    SELECT response_id, stop ->> 'tag' AS tag, stop ->> 'title' AS title,
           TRY_CAST(stop ->> 'lat' AS DOUBLE) AS lat, TRY_CAST(stop ->> 'lon' AS DOUBLE) AS lon
    FROM well_formed_responses,
         unnest(CASE json_type(payload, '$.route.stop')
             WHEN 'ARRAY' THEN payload -> '$.route.stop[*]'
             WHEN 'OBJECT' THEN [payload -> '$.route.stop']
         END) WITH ORDINALITY AS entries (stop, n)
    QUALIFY row_number() OVER (PARTITION BY response_id, tag ORDER BY n) = 1
),
calls AS (
    SELECT response_id, direction_index, fetched_at, route_tag, agency_tag, n,
           direction ->> 'tag' AS direction_tag, stop ->> 'tag' AS tag
    FROM direction_entries,
         unnest(CASE json_type(direction, '$.stop')
             WHEN 'ARRAY' THEN direction -> '$.stop[*]'
             WHEN 'OBJECT' THEN [direction -> '$.stop']
         END) WITH ORDINALITY AS entries (stop, n)
)
SELECT response_id, direction_index, fetched_at, tag || '_' || direction_tag AS stop_key,
       tag, title, if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon,
       route_tag, direction_tag, n::INT AS stop_along_direction, agency_tag
FROM calls JOIN catalogue USING (response_id, tag)
