-- The distinct tags and coordinates of the agency's stops.
-- uses: the_agency
SELECT DISTINCT tag, lat, lon FROM stops WHERE agency_tag IN (FROM the_agency)
