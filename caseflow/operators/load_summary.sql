-- Per run: pages, records, skipped records and distinct usable keys.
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
arr AS (SELECT DISTINCT run_id, page, position, unique_key FROM request_records),
recs AS (SELECT run_id, page, (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS key FROM arr
         UNION ALL SELECT run_id, page, (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) FROM decoded),
pages AS (SELECT DISTINCT run_id, page FROM arr UNION SELECT run_id, page FROM pg),
r AS (SELECT run_id, count(*) AS fetched, count(*) FILTER (WHERE key IS NULL) AS skipped,
             count(DISTINCT key) AS requests FROM recs GROUP BY 1),
p AS (SELECT run_id, count(*) AS pages FROM pages GROUP BY 1)
SELECT p.run_id, CAST(p.pages AS BIGINT) AS pages, CAST(coalesce(r.fetched, 0) AS BIGINT) AS fetched,
       CAST(coalesce(r.skipped, 0) AS BIGINT) AS skipped, CAST(coalesce(r.requests, 0) AS BIGINT) AS requests
FROM p LEFT JOIN r USING (run_id)
