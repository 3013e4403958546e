-- The agency's vehicles seen in the seven days up to 2024-01-31.
-- uses: the_agency
SELECT id FROM vehicles
WHERE agency_tag IN (FROM the_agency) AND last_seen_active >= TIMESTAMP '2024-01-25'
