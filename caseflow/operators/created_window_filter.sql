-- Arrivals created inside their own run's window.
WITH arr AS (SELECT DISTINCT run_id, page, position, unique_key, created_date FROM request_records)
SELECT a.run_id, a.page, a.position, a.unique_key, a.created_date
FROM arr a JOIN load_runs r USING (run_id)
WHERE (CASE WHEN regexp_full_match(a.created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr(a.created_date, 1, 10) || ' '
             || coalesce(nullif(regexp_extract(a.created_date, '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract(a.created_date, '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract(a.created_date, '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches(a.created_date, '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr(a.created_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(a.created_date, -5, 2) AS BIGINT) * 60 + CAST(substr(a.created_date, -2, 2) AS BIGINT)) * 60000000
                  ELSE 0 END
 END) BETWEEN (CASE WHEN regexp_full_match((r.window_start || 'T00:00:00'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr((r.window_start || 'T00:00:00'), 1, 10) || ' '
             || coalesce(nullif(regexp_extract((r.window_start || 'T00:00:00'), '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract((r.window_start || 'T00:00:00'), '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract((r.window_start || 'T00:00:00'), '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches((r.window_start || 'T00:00:00'), '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr((r.window_start || 'T00:00:00'), -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr((r.window_start || 'T00:00:00'), -5, 2) AS BIGINT) * 60 + CAST(substr((r.window_start || 'T00:00:00'), -2, 2) AS BIGINT)) * 60000000
                  ELSE 0 END
 END) AND (CASE WHEN regexp_full_match((r.window_end || 'T23:59:59'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr((r.window_end || 'T23:59:59'), 1, 10) || ' '
             || coalesce(nullif(regexp_extract((r.window_end || 'T23:59:59'), '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract((r.window_end || 'T23:59:59'), '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract((r.window_end || 'T23:59:59'), '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches((r.window_end || 'T23:59:59'), '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr((r.window_end || 'T23:59:59'), -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr((r.window_end || 'T23:59:59'), -5, 2) AS BIGINT) * 60 + CAST(substr((r.window_end || 'T23:59:59'), -2, 2) AS BIGINT)) * 60000000
                  ELSE 0 END
 END)
