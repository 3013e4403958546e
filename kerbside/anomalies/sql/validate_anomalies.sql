-- Per kind, the alerts that overlap a log entry and the entries that overlap an alert.
-- uses: off_route_readings, stalled_vehicles, slow_leg_anomalies
WITH spans(is_alert, kind, vehicle_id, start_time, end_time) AS (
    SELECT true, 'detour', vehicle_id, read_time, read_time FROM off_route_readings
    UNION ALL
    SELECT true, 'breakdown', vehicle_id, start_time, end_time FROM stalled_vehicles
    UNION ALL
    SELECT true, 'crawl', vehicle_id, depart_time, depart_time + to_seconds(travel_s)
    FROM slow_leg_anomalies
    UNION ALL
    SELECT DISTINCT false, kind, vehicle_id, start_time, end_time
    FROM disruption_log
    WHERE vehicle_id IS NOT NULL AND start_time <= end_time
),
judged AS (
    SELECT kind, is_alert, EXISTS (
        FROM spans b
        WHERE b.is_alert <> a.is_alert AND b.kind = a.kind AND b.vehicle_id = a.vehicle_id
          AND b.start_time <= a.end_time AND a.start_time <= b.end_time
    ) AS matched
    FROM spans a
)
SELECT kind,
       count(*) FILTER (is_alert) AS alerts, count(*) FILTER (is_alert AND matched) AS confirmed,
       count(*) FILTER (NOT is_alert) AS entries, count(*) FILTER (NOT is_alert AND matched) AS found,
       confirmed / nullif(alerts, 0) AS confirmed_share, found / nullif(entries, 0) AS found_share
FROM (VALUES ('detour'), ('breakdown'), ('crawl')) kinds(kind) LEFT JOIN judged USING (kind)
GROUP BY kind
