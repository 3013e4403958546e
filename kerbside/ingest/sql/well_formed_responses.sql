-- Each response whose payload is a JSON object, once.
SELECT DISTINCT * REPLACE (TRY_CAST(payload AS JSON) AS payload)
FROM feed_responses
WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
