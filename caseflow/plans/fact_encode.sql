-- Every accepted, non-fatal arrival with its names replaced by member ids.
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
after AS (SELECT dimension, id, name FROM old UNION ALL SELECT dimension, id, name FROM added),
ok AS (SELECT * FROM acc WHERE created_date IS NOT NULL AND created_date <> ''
                          AND (latitude IS NULL OR latitude = '' OR regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') OR regexp_full_match(lower(regexp_replace(latitude, '^\s+|\s+$', '', 'g')), 'nan')) AND (longitude IS NULL OR longitude = '' OR regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') OR regexp_full_match(lower(regexp_replace(longitude, '^\s+|\s+$', '', 'g')), 'nan')))
SELECT ok.run_id, ok.page, ok.position, ok.key AS unique_key, (CASE WHEN ok.created_date IS NULL OR ok.created_date = '' THEN NULL
      WHEN regexp_full_match(ok.created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           AND try_strptime(substr(ok.created_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      THEN substr(ok.created_date, 1, 19) || CASE WHEN regexp_matches(substr(ok.created_date, 21), '[1-9]') THEN '.' || rpad(substr(ok.created_date, 21), 6, '0') ELSE '' END || '+00:00'
      ELSE ok.created_date END) AS created_date, (CASE WHEN ok.closed_date IS NULL OR ok.closed_date = '' THEN NULL
      WHEN regexp_full_match(ok.closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           AND try_strptime(substr(ok.closed_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      THEN substr(ok.closed_date, 1, 19) || CASE WHEN regexp_matches(substr(ok.closed_date, 21), '[1-9]') THEN '.' || rpad(substr(ok.closed_date, 21), 6, '0') ELSE '' END || '+00:00'
      ELSE ok.closed_date END) AS closed_date,
       ok.resolution_description, ok.incident_zip, (CASE WHEN ok.latitude IS NULL OR ok.latitude = '' THEN NULL WHEN regexp_full_match(regexp_replace(ok.latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') THEN CAST(regexp_replace(ok.latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS latitude, (CASE WHEN ok.longitude IS NULL OR ok.longitude = '' THEN NULL WHEN regexp_full_match(regexp_replace(ok.longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') THEN CAST(regexp_replace(ok.longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS longitude,
       m_agency.id AS agency_id, m_complaint_type.id AS complaint_type_id, m_descriptor.id AS descriptor_id, m_borough.id AS borough_id FROM ok LEFT JOIN after m_agency ON m_agency.dimension = 'agency' AND m_agency.name = ok.agency
LEFT JOIN after m_complaint_type ON m_complaint_type.dimension = 'complaint_type' AND m_complaint_type.name = ok.complaint_type
LEFT JOIN after m_descriptor ON m_descriptor.dimension = 'descriptor' AND m_descriptor.name = ok.descriptor
LEFT JOIN after m_borough ON m_borough.dimension = 'borough' AND m_borough.name = ok.borough
