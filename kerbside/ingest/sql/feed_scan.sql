-- Each response with its number of copies, size and status.
SELECT response_id, endpoint, agency_tag, route_tag, vehicle_id, fetched_at,
       count(*) AS copies,
       strlen(payload) AS payload_bytes,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN json_type(TRY_CAST(payload AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN list_contains(json_keys(TRY_CAST(payload AS JSON)), 'Error') THEN 'error'
            ELSE 'ok' END AS status
FROM feed_responses
GROUP BY response_id, endpoint, agency_tag, route_tag, vehicle_id, fetched_at, payload
