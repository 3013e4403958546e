-- Megabytes per database, rounded half up in whole-number arithmetic.
SELECT table_schema AS db_name,
       ((sum(data_length::HUGEINT + index_length) * 10 + 524288) // 1048576)::DOUBLE / 10 AS size_mb
FROM storage_files
GROUP BY table_schema
