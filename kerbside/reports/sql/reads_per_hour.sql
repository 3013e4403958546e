-- Readings per hour of 2024-01-30.
SELECT *, (sum(reads_taken) OVER (ORDER BY hour))::BIGINT AS cumul_reads
FROM (
    SELECT read_time::DATE AS date, hour(read_time)::INT AS hour,
           count(DISTINCT id) AS vehicles_seen, count(*) AS reads_taken
    FROM vehicle_locations
    WHERE read_time::DATE = DATE '2024-01-30'
    GROUP BY ALL
)
