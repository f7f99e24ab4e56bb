-- Primary-key, unique-name and not-null violations.
SELECT 'stored_requests' AS table_name, 'primary_key' AS check_name, CAST(unique_key AS VARCHAR) AS key_value, count(*) AS occurrences
FROM stored_requests GROUP BY unique_key HAVING count(*) > 1
UNION ALL
SELECT 'stored_requests', 'not_null', CAST(unique_key AS VARCHAR), count(*) FROM stored_requests WHERE created_date IS NULL GROUP BY unique_key
UNION ALL
SELECT dimension, 'primary_key', CAST(id AS VARCHAR), count(*) FROM dimension_members GROUP BY dimension, id HAVING count(*) > 1
UNION ALL
SELECT dimension, 'not_null', CAST(id AS VARCHAR), count(*) FROM dimension_members WHERE name IS NULL GROUP BY dimension, id
UNION ALL
SELECT dimension, 'unique_name', name, count(*) FROM dimension_members WHERE name IS NOT NULL GROUP BY dimension, name HAVING count(*) > 1
