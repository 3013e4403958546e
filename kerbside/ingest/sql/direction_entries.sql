-- The tagged direction entries of all route configurations, as JSON.
-- uses: well_formed_responses
SELECT well_formed_responses.*, (n - 1)::INT AS direction_index, direction
FROM well_formed_responses,
     unnest(CASE json_type(payload, '$.route.direction')
         WHEN 'ARRAY' THEN payload -> '$.route.direction[*]'
         WHEN 'OBJECT' THEN [payload -> '$.route.direction']
     END) WITH ORDINALITY AS entries (direction, n)
WHERE endpoint = 'routeConfig' AND (direction ->> 'tag') IS NOT NULL
