-- Trip durations in two-minute bins, per direction and starting hour.
-- uses: trip_summaries
SELECT *, trips / sum(trips) OVER (PARTITION BY direction_tag, hour) AS share
FROM (
    SELECT direction_tag, hour(trip_id)::INT AS hour, duration_s // 120 * 2 AS bin_start_min,
           count(*) AS trips
    FROM trip_summaries
    WHERE direction_count = 1
    GROUP BY ALL
)
