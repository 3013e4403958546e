-- The agency's routes in polling order.
-- uses: the_agency
SELECT agency_tag, tag AS route_tag,
       row_number() OVER (
           ORDER BY TRY_CAST(regexp_extract(tag, '^[0-9]{1,18}$') AS BIGINT) NULLS LAST, tag
       ) AS list_position
FROM routes
WHERE agency_tag IN (FROM the_agency)
