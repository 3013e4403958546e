-- Each route's hourly mean speed against its daily mean.
SELECT route_tag, read_time::DATE AS read_date, hour(read_time)::INT AS hour,
       count(*) AS readings, avg(speed_kmhr) AS mean_speed,
       avg(speed_kmhr) / nullif(any_value(daily_mean), 0) AS relative_speed
FROM (
    SELECT *, avg(speed_kmhr) OVER (PARTITION BY route_tag, read_time::DATE) AS daily_mean
    FROM vehicle_locations
    WHERE route_tag IN (SELECT tag FROM routes) AND read_time IS NOT NULL AND speed_kmhr IS NOT NULL
)
GROUP BY ALL
