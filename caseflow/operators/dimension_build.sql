-- The four dimensions from the fetched records alone, in first-arrival order.
WITH arr AS (SELECT DISTINCT run_id, page, position, unique_key, created_date, closed_date, resolution_description, incident_zip, latitude, longitude, agency, complaint_type, descriptor, borough FROM request_records),
keyed AS (SELECT *, (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS key FROM arr),
refused AS (SELECT DISTINCT run_id, page FROM keyed WHERE ((CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NOT NULL AND (created_date IS NULL OR created_date = '' OR (latitude IS NOT NULL AND latitude <> '' AND NOT regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') AND NOT regexp_full_match(lower(regexp_replace(latitude, '^\s+|\s+$', '', 'g')), 'nan')) OR (longitude IS NOT NULL AND longitude <> '' AND NOT regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') AND NOT regexp_full_match(lower(regexp_replace(longitude, '^\s+|\s+$', '', 'g')), 'nan'))))),
acc AS (SELECT keyed.* FROM keyed LEFT JOIN refused USING (run_id, page) WHERE key IS NOT NULL AND refused.run_id IS NULL),
names AS (
  SELECT 'agency' AS dimension, agency AS name, (run_id * 1000000000000 + page * 1000000 + position) AS o FROM acc WHERE agency IS NOT NULL UNION ALL SELECT 'complaint_type' AS dimension, complaint_type AS name, (run_id * 1000000000000 + page * 1000000 + position) AS o FROM acc WHERE complaint_type IS NOT NULL UNION ALL SELECT 'descriptor' AS dimension, descriptor AS name, (run_id * 1000000000000 + page * 1000000 + position) AS o FROM acc WHERE descriptor IS NOT NULL UNION ALL SELECT 'borough' AS dimension, borough AS name, (run_id * 1000000000000 + page * 1000000 + position) AS o FROM acc WHERE borough IS NOT NULL
),
firsts AS (SELECT dimension, name, min(o) AS o FROM names GROUP BY 1, 2),
old AS (SELECT DISTINCT dimension, id, name FROM dimension_members),
added AS (
  SELECT f.dimension, f.name,
         coalesce((SELECT max(id) FROM old WHERE old.dimension = f.dimension), 0)
           + row_number() OVER (PARTITION BY f.dimension ORDER BY f.o) AS id
  FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM old WHERE old.dimension = f.dimension AND old.name = f.name)
),
after AS (SELECT dimension, id, name FROM old UNION ALL SELECT dimension, id, name FROM added)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY o) AS BIGINT) AS id, name FROM firsts
