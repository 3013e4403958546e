-- Volume and failures of each endpoint per hour.
-- uses: feed_scan
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       (sum(copies) - count(*))::BIGINT AS repeats,
       coalesce(sum(payload_bytes), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (status = 'empty') AS empty,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'error') AS error,
       count(*) FILTER (status = 'ok') / count(*) AS ok_share
FROM feed_scan
GROUP BY ALL
