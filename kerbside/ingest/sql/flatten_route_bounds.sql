-- The title and bounds in each route configuration.
-- uses: well_formed_responses
SELECT response_id, fetched_at, tag, title,
       if(isfinite(latmin), latmin, NULL) AS latmin, if(isfinite(latmax), latmax, NULL) AS latmax,
       if(isfinite(lonmin), lonmin, NULL) AS lonmin, if(isfinite(lonmax), lonmax, NULL) AS lonmax,
       agency_tag
FROM (
    SELECT *, route_tag AS tag, payload ->> '$.route.title' AS title,
           TRY_CAST(payload ->> '$.route.latMin' AS DOUBLE) AS latmin,
           TRY_CAST(payload ->> '$.route.latMax' AS DOUBLE) AS latmax,
           TRY_CAST(payload ->> '$.route.lonMin' AS DOUBLE) AS lonmin,
           TRY_CAST(payload ->> '$.route.lonMax' AS DOUBLE) AS lonmax
    FROM well_formed_responses
    WHERE endpoint = 'routeConfig' AND json_type(payload, '$.route') = 'OBJECT'
)
