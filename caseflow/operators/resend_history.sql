-- Arrivals, runs and distinct versions per usable key.
WITH arr AS (SELECT DISTINCT run_id, page, position, unique_key, created_date, closed_date, resolution_description, incident_zip, latitude, longitude, agency, complaint_type, descriptor, borough FROM request_records),
k AS (SELECT (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS key, * FROM arr WHERE (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NOT NULL)
SELECT key AS unique_key, count(*) AS arrivals, count(DISTINCT run_id) AS runs,
       count(DISTINCT (created_date, closed_date, resolution_description, incident_zip, latitude, longitude, agency, complaint_type, descriptor, borough)) AS versions, min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM k GROUP BY 1
