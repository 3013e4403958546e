-- The schedules table after a load.
-- uses: the_agency, flatten_schedules
WITH loaded AS (
    SELECT * EXCLUDE (response_id, cell_index)
    FROM flatten_schedules
    WHERE agency_tag IN (FROM the_agency) AND schedule_key IS NOT NULL
      AND route_tag IN (SELECT tag FROM routes WHERE agency_tag IN (FROM the_agency))
    QUALIFY row_number() OVER (
        PARTITION BY schedule_key ORDER BY last_extracted DESC, response_id DESC
    ) = 1
)
FROM loaded UNION ALL FROM schedules ANTI JOIN loaded USING (schedule_key)
