-- The latest fresh poll of each reading key.
-- uses: drop_stale_readings
SELECT * EXCLUDE (response_id, entry_index, endpoint, fetched_at), fetched_at,
       count(*) OVER (PARTITION BY reading_key) AS polls
FROM drop_stale_readings
QUALIFY row_number() OVER (
    PARTITION BY reading_key ORDER BY fetched_at DESC, read_time DESC, response_id DESC, entry_index
) = 1
