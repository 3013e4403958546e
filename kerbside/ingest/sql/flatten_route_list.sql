-- The tagged entries of all route lists.
-- uses: well_formed_responses
SELECT response_id, (n - 1)::INT AS entry_index, fetched_at,
       route ->> 'tag' AS tag, route ->> 'title' AS title,
       NULL::DOUBLE AS latmin, NULL::DOUBLE AS latmax,
       NULL::DOUBLE AS lonmin, NULL::DOUBLE AS lonmax, agency_tag
FROM well_formed_responses,
     unnest(CASE json_type(payload, '$.route')
         WHEN 'ARRAY' THEN payload -> '$.route[*]'
         WHEN 'OBJECT' THEN [payload -> '$.route']
     END) WITH ORDINALITY AS entries (route, n)
WHERE endpoint = 'routeList' AND (route ->> 'tag') IS NOT NULL
