-- The fact table after re-loading the records created from 2026-03-01 to 2026-03-31.
WITH arr AS (SELECT DISTINCT run_id, page, position, unique_key, created_date, closed_date, resolution_description, incident_zip, latitude, longitude, agency, complaint_type, descriptor, borough FROM request_records
            WHERE (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr(created_date, 1, 10) || ' '
             || coalesce(nullif(regexp_extract(created_date, '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract(created_date, '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract(created_date, '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches(created_date, '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr(created_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(created_date, -5, 2) AS BIGINT) * 60 + CAST(substr(created_date, -2, 2) AS BIGINT)) * 60000000
                  ELSE 0 END
 END) BETWEEN (CASE WHEN regexp_full_match('2026-03-01T00:00:00', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr('2026-03-01T00:00:00', 1, 10) || ' '
             || coalesce(nullif(regexp_extract('2026-03-01T00:00:00', '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract('2026-03-01T00:00:00', '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract('2026-03-01T00:00:00', '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches('2026-03-01T00:00:00', '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr('2026-03-01T00:00:00', -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr('2026-03-01T00:00:00', -5, 2) AS BIGINT) * 60 + CAST(substr('2026-03-01T00:00:00', -2, 2) AS BIGINT)) * 60000000
                  ELSE 0 END
 END) AND (CASE WHEN regexp_full_match('2026-03-31T23:59:59', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr('2026-03-31T23:59:59', 1, 10) || ' '
             || coalesce(nullif(regexp_extract('2026-03-31T23:59:59', '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract('2026-03-31T23:59:59', '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract('2026-03-31T23:59:59', '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches('2026-03-31T23:59:59', '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr('2026-03-31T23:59:59', -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr('2026-03-31T23:59:59', -5, 2) AS BIGINT) * 60 + CAST(substr('2026-03-31T23:59:59', -2, 2) AS BIGINT)) * 60000000
                  ELSE 0 END
 END)),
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
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY run_id DESC, page DESC, position DESC) AS rn
                          FROM acc) WHERE rn = 1),
batch AS (SELECT latest.key AS unique_key, (CASE WHEN latest.created_date IS NULL OR latest.created_date = '' THEN NULL
      WHEN regexp_full_match(latest.created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           AND try_strptime(substr(latest.created_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      THEN substr(latest.created_date, 1, 19) || CASE WHEN regexp_matches(substr(latest.created_date, 21), '[1-9]') THEN '.' || rpad(substr(latest.created_date, 21), 6, '0') ELSE '' END || '+00:00'
      ELSE latest.created_date END) AS created_date, (CASE WHEN latest.closed_date IS NULL OR latest.closed_date = '' THEN NULL
      WHEN regexp_full_match(latest.closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           AND try_strptime(substr(latest.closed_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      THEN substr(latest.closed_date, 1, 19) || CASE WHEN regexp_matches(substr(latest.closed_date, 21), '[1-9]') THEN '.' || rpad(substr(latest.closed_date, 21), 6, '0') ELSE '' END || '+00:00'
      ELSE latest.closed_date END) AS closed_date,
       latest.resolution_description, latest.incident_zip, (CASE WHEN latest.latitude IS NULL OR latest.latitude = '' THEN NULL WHEN regexp_full_match(regexp_replace(latest.latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') THEN CAST(regexp_replace(latest.latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS latitude, (CASE WHEN latest.longitude IS NULL OR latest.longitude = '' THEN NULL WHEN regexp_full_match(regexp_replace(latest.longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') THEN CAST(regexp_replace(latest.longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS longitude,
       m_agency.id AS agency_id, m_complaint_type.id AS complaint_type_id, m_descriptor.id AS descriptor_id, m_borough.id AS borough_id FROM latest LEFT JOIN after m_agency ON m_agency.dimension = 'agency' AND m_agency.name = latest.agency
LEFT JOIN after m_complaint_type ON m_complaint_type.dimension = 'complaint_type' AND m_complaint_type.name = latest.complaint_type
LEFT JOIN after m_descriptor ON m_descriptor.dimension = 'descriptor' AND m_descriptor.name = latest.descriptor
LEFT JOIN after m_borough ON m_borough.dimension = 'borough' AND m_borough.name = latest.borough),
stored AS (SELECT DISTINCT * FROM stored_requests)
SELECT * FROM batch
UNION ALL
SELECT s.* FROM stored s WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.unique_key = s.unique_key)
