-- The ids on the watch list.
SELECT DISTINCT id FROM vehicles_validation
