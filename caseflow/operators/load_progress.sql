-- Per run: records fetched and skipped against the count estimate for its window.
WITH pg AS (SELECT DISTINCT run_id, page, landed_at, body FROM request_pages),
elems AS (
  SELECT run_id, page, landed_at, unnest(CAST(body AS JSON[])) AS rec,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position
  FROM pg
),
decoded AS (
  SELECT run_id, page, CAST(position AS INTEGER) AS position, landed_at, rec->>'unique_key' AS unique_key, rec->>'created_date' AS created_date, rec->>'closed_date' AS closed_date, rec->>'resolution_description' AS resolution_description, rec->>'incident_zip' AS incident_zip, rec->>'latitude' AS latitude, rec->>'longitude' AS longitude, rec->>'agency' AS agency, rec->>'complaint_type' AS complaint_type, rec->>'descriptor' AS descriptor, rec->>'borough' AS borough
  FROM elems
),
arr AS (SELECT DISTINCT run_id, page, position, unique_key, created_date FROM request_records),
recs AS (SELECT run_id, unique_key, created_date FROM arr
         UNION ALL SELECT run_id, unique_key, created_date FROM decoded),
f AS (SELECT run_id, count(*) AS fetched, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL) AS skipped FROM recs GROUP BY 1),
e AS (SELECT r.run_id, count(x.run_id) FILTER (WHERE (CASE WHEN regexp_full_match(x.created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr(x.created_date, 1, 10) || ' '
             || coalesce(nullif(regexp_extract(x.created_date, '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract(x.created_date, '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract(x.created_date, '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches(x.created_date, '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr(x.created_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(x.created_date, -5, 2) AS BIGINT) * 60 + CAST(substr(x.created_date, -2, 2) AS BIGINT)) * 60000000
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
 END)
                                                  AND (CASE WHEN regexp_full_match((r.window_end || 'T23:59:59'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN epoch_us(try_strptime(substr((r.window_end || 'T23:59:59'), 1, 10) || ' '
             || coalesce(nullif(regexp_extract((r.window_end || 'T23:59:59'), '^.{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':'
             || coalesce(nullif(regexp_extract((r.window_end || 'T23:59:59'), '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') || '.'
             || rpad(left(regexp_extract((r.window_end || 'T23:59:59'), '^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f'))
           - CASE WHEN regexp_matches((r.window_end || 'T23:59:59'), '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr((r.window_end || 'T23:59:59'), -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr((r.window_end || 'T23:59:59'), -5, 2) AS BIGINT) * 60 + CAST(substr((r.window_end || 'T23:59:59'), -2, 2) AS BIGINT)) * 60000000
                  ELSE 0 END
 END)) AS estimate
      FROM load_runs r LEFT JOIN recs x ON x.run_id = r.run_id GROUP BY 1)
SELECT coalesce(e.run_id, f.run_id) AS run_id, CAST(coalesce(f.fetched, 0) AS BIGINT) AS fetched,
       CAST(coalesce(f.skipped, 0) AS BIGINT) AS skipped, CAST(coalesce(e.estimate, 0) AS BIGINT) AS estimate,
       CASE WHEN coalesce(e.estimate, 0) > 0 THEN 100.0 * coalesce(f.fetched, 0) / e.estimate END AS pct_of_estimate
FROM e FULL OUTER JOIN f ON e.run_id = f.run_id
