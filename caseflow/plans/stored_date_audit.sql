-- Stored date texts not in the canonical form, and whether they read.
WITH sr AS (SELECT DISTINCT unique_key, created_date, closed_date FROM stored_requests),
cells AS (SELECT unique_key, 'created_date' AS column_name, created_date AS value FROM sr
          UNION ALL SELECT unique_key, 'closed_date', closed_date FROM sr)
SELECT unique_key, column_name, value, (CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr(value, 1, 10) || ' '
             || coalesce(nullif(regexp_extract(value, '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract(value, '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract(value, '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches(value, '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr(value, -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(value, -5, 2) AS BIGINT) * 60 + CAST(substr(value, -2, 2) AS BIGINT)) * 60000000
                  ELSE 0 END
 END) IS NOT NULL AS readable
FROM cells
WHERE value IS NOT NULL AND NOT (
  regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?\+00:00')
  AND try_strptime(substr(value, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)
