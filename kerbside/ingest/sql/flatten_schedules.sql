-- The cells of all timetables, numbered across each response.
-- uses: well_formed_responses
WITH sheets AS MATERIALIZED (
    SELECT response_id, route_tag, agency_tag, fetched_at, i, sheet,
           sheet ->> 'scheduleClass' AS schedule_class, sheet ->> 'serviceClass' AS service_class,
           sheet ->> 'title' AS route_title, sheet ->> 'direction' AS direction_name
    FROM well_formed_responses,
         unnest(CASE json_type(payload, '$.route')
             WHEN 'ARRAY' THEN payload -> '$.route[*]'
             WHEN 'OBJECT' THEN [payload -> '$.route']
         END) WITH ORDINALITY AS entries (sheet, i)
    WHERE endpoint = 'schedule'
),
runs AS MATERIALIZED (
    SELECT * EXCLUDE (sheet)
    FROM sheets,
         unnest(CASE json_type(sheet, '$.tr')
             WHEN 'ARRAY' THEN sheet -> '$.tr[*]'
             WHEN 'OBJECT' THEN [sheet -> '$.tr']
         END) WITH ORDINALITY AS entries (run, j)
),
cells AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY i, j, k) - 1 AS n
    FROM runs,
         unnest(CASE json_type(run, '$.stop')
             WHEN 'ARRAY' THEN run -> '$.stop[*]'
             WHEN 'OBJECT' THEN [run -> '$.stop']
         END) WITH ORDINALITY AS entries (cell, k)
)
SELECT response_id, n::INT AS cell_index,
       route_tag || '_' || schedule_class || '_' || printf('%08d', n) AS schedule_key,
       schedule_class, service_class, route_tag, route_title, direction_name,
       run ->> 'blockID' AS block_id, cell ->> 'tag' AS stop_tag,
       TRY_CAST(regexp_extract(cell ->> 'epochTime', '^[+-]?\d+$') AS INT) AS epoch_time,
       cell ->> 'content' AS eta, agency_tag, fetched_at AS last_extracted
FROM cells
