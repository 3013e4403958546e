-- Each stop tag's node and smallest position.
-- uses: stop_coords
SELECT *, count(*) OVER (PARTITION BY node) AS node_tags
FROM (
    SELECT tag AS stop_tag, replace(replace(replace(tag, '_IB', ''), '_OB', ''), '_ar', '') AS node,
           first(lat ORDER BY lat, lon) FILTER (placed) AS lat,
           first(lon ORDER BY lat, lon) FILTER (placed) AS lon,
           count(*) FILTER (placed) AS position_count
    FROM (SELECT *, abs(lat) <= 90 AND abs(lon) <= 180 AS placed FROM stop_coords)
    WHERE tag IS NOT NULL
    GROUP BY tag
)
