-- The edges between consecutive stops of the agency's directions.
-- uses: direction_list
WITH calls AS (
    SELECT direction_tag, stop_along_direction::BIGINT AS n, min(tag) AS tag
    FROM stops SEMI JOIN direction_list USING (direction_tag)
    WHERE tag IS NOT NULL
    GROUP BY ALL
)
SELECT concat_ws('_', a.tag, b.tag, direction_tag) AS edge_key,
       a.tag AS stop_tag1, b.tag AS stop_tag2,
       replace(replace(replace(a.tag, '_IB', ''), '_OB', ''), '_ar', '') AS node1,
       replace(replace(replace(b.tag, '_IB', ''), '_OB', ''), '_ar', '') AS node2,
       direction_tag, NULL::BOOLEAN AS is_connection
FROM calls a JOIN calls b USING (direction_tag)
WHERE b.n = a.n + 1
