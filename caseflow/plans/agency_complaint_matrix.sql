-- Requests and closures per named agency and complaint type.
WITH sr AS (SELECT DISTINCT * FROM stored_requests),
req AS (
  SELECT sr.*,
         (CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr(created_date, 1, 10) || ' '
             || coalesce(nullif(regexp_extract(created_date, '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract(created_date, '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract(created_date, '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches(created_date, '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr(created_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(created_date, -5, 2) AS BIGINT) * 60 + CAST(substr(created_date, -2, 2) AS BIGINT)) * 60000000
                  ELSE 0 END
 END) AS created_us,
         (CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr(closed_date, 1, 10) || ' '
             || coalesce(nullif(regexp_extract(closed_date, '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract(closed_date, '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract(closed_date, '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches(closed_date, '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr(closed_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(closed_date, -5, 2) AS BIGINT) * 60 + CAST(substr(closed_date, -2, 2) AS BIGINT)) * 60000000
                  ELSE 0 END
 END) AS closed_us,
         (CASE WHEN regexp_full_match(substr(created_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(created_date, 1, 10) AS DATE) END) AS request_date
  FROM sr
),
dim AS (SELECT DISTINCT dimension, id, name FROM dimension_members)
SELECT agency_m.name AS agency, complaint_type_m.name AS complaint_type,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE closed_date IS NOT NULL) AS BIGINT) AS closed_requests
FROM req
LEFT JOIN (SELECT id, name FROM dim WHERE dimension = 'agency') agency_m ON agency_m.id = req.agency_id
LEFT JOIN (SELECT id, name FROM dim WHERE dimension = 'complaint_type') complaint_type_m ON complaint_type_m.id = req.complaint_type_id
WHERE agency_m.name IS NOT NULL AND complaint_type_m.name IS NOT NULL
GROUP BY 1, 2
