-- Readings per day in the month up to 2024-02-25.
SELECT *, (sum(reads_taken) OVER (ORDER BY date))::BIGINT AS cumul_reads
FROM (
    SELECT read_time::DATE AS date, strftime(read_time, '%a') AS weekday,
           count(DISTINCT id) AS vehicles_seen, count(*) AS reads_taken
    FROM vehicle_locations
    WHERE read_time >= TIMESTAMP '2024-01-25'
    GROUP BY ALL
)
