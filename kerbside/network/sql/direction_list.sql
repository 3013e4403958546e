-- The tags of the agency's directions.
-- uses: the_agency
SELECT tag AS direction_tag FROM directions WHERE agency_tag IN (FROM the_agency)
