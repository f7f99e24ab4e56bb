-- Typed records with usable keys and the fatal flag.
WITH arr AS (SELECT DISTINCT run_id, page, position, unique_key, created_date, closed_date, resolution_description, incident_zip, latitude, longitude, agency, complaint_type, descriptor, borough FROM request_records)
SELECT run_id, page, position, (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS unique_key, (CASE WHEN created_date IS NULL OR created_date = '' THEN NULL
      WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           AND try_strptime(substr(created_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      THEN substr(created_date, 1, 19) || CASE WHEN regexp_matches(substr(created_date, 21), '[1-9]') THEN '.' || rpad(substr(created_date, 21), 6, '0') ELSE '' END || '+00:00'
      ELSE created_date END) AS created_date,
       (CASE WHEN closed_date IS NULL OR closed_date = '' THEN NULL
      WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           AND try_strptime(substr(closed_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      THEN substr(closed_date, 1, 19) || CASE WHEN regexp_matches(substr(closed_date, 21), '[1-9]') THEN '.' || rpad(substr(closed_date, 21), 6, '0') ELSE '' END || '+00:00'
      ELSE closed_date END) AS closed_date, resolution_description, incident_zip,
       (CASE WHEN latitude IS NULL OR latitude = '' THEN NULL WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') THEN CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS latitude, (CASE WHEN longitude IS NULL OR longitude = '' THEN NULL WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS longitude, agency, complaint_type, descriptor, borough,
       (created_date IS NULL OR created_date = '' OR NOT ((latitude IS NULL OR latitude = '' OR regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') OR regexp_full_match(lower(regexp_replace(latitude, '^\s+|\s+$', '', 'g')), 'nan')) AND (longitude IS NULL OR longitude = '' OR regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') OR regexp_full_match(lower(regexp_replace(longitude, '^\s+|\s+$', '', 'g')), 'nan')))) AS fatal
FROM arr WHERE (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NOT NULL
