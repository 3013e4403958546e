-- Known and watched vehicles, flagged.
-- uses: the_agency, active_vehicles, validation_vehicles
WITH own AS (SELECT id FROM vehicles WHERE agency_tag IN (FROM the_agency))
SELECT id, id IN (FROM own) AS known, id IN (FROM active_vehicles) AS active,
       id IN (FROM validation_vehicles) AS watched
FROM (FROM own UNION FROM validation_vehicles)
