-- One text row per element of each distinct landed page.
WITH pg AS (SELECT DISTINCT run_id, page, landed_at, body FROM request_pages),
elems AS (
  SELECT run_id, page, landed_at, unnest(CAST(body AS JSON[])) AS rec,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position
  FROM pg
),
decoded AS (
  SELECT run_id, page, CAST(position AS INTEGER) AS position, landed_at, rec->>'unique_key' AS unique_key, rec->>'created_date' AS created_date, rec->>'closed_date' AS closed_date, rec->>'resolution_description' AS resolution_description, rec->>'incident_zip' AS incident_zip, rec->>'latitude' AS latitude, rec->>'longitude' AS longitude, rec->>'agency' AS agency, rec->>'complaint_type' AS complaint_type, rec->>'descriptor' AS descriptor, rec->>'borough' AS borough
  FROM elems
)
SELECT * FROM decoded
