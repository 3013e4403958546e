-- The export lines that have eleven fields, typed.
WITH split AS (
    SELECT line_id,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
           ) AS texts,
           list_transform(texts, lambda t: if(t IN ('', 'None', 'nan'), NULL, t)) AS f,
           TRY_CAST(f[5] AS DOUBLE) AS lat,
           TRY_CAST(f[6] AS DOUBLE) AS lon
    FROM location_export_lines
    WHERE line_text <> 'route_tag,predictable,heading,speed_kmhr,lat,lon,id,direction_tag,'
                       || 'agency_tag,read_time,key'
)
SELECT f[11] AS reading_key, f[1] AS route_tag,
       CASE WHEN f[2] IN ('True', '1') THEN true WHEN f[2] IN ('False', '0') THEN false END
           AS predictable,
       TRY_CAST(regexp_extract(f[3], '^[+-]?\d+$') AS INT) AS heading,
       TRY_CAST(regexp_extract(f[4], '^[+-]?\d+$') AS INT) AS speed_kmhr,
       if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon,
       f[7] AS id, f[8] AS direction_tag, f[9] AS agency_tag,
       try_strptime(f[10], '%Y-%m-%d %H:%M:%S') AS read_time, line_id
FROM split
WHERE len(f) = 11
