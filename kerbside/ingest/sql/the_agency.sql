-- The agency that the database serves.
SELECT tag FROM agencies ORDER BY id LIMIT 1
