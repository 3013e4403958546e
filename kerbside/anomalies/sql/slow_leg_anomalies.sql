-- Legs far above their link's median.
-- uses: leg_travel_times
WITH centred AS (
    SELECT *, quantile_disc(travel_s, 0.5) OVER link AS median_s
    FROM leg_travel_times
    WINDOW link AS (PARTITION BY direction_tag, stop_tag1, stop_tag2)
    QUALIFY count(*) OVER link >= 10
)
SELECT *, quantile_disc(abs(travel_s - median_s), 0.5) OVER link AS mad_s,
       travel_s - median_s AS excess_s
FROM centred
WINDOW link AS (PARTITION BY direction_tag, stop_tag1, stop_tag2)
QUALIFY excess_s > 60 AND excess_s > 5 * mad_s
