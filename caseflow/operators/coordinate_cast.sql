-- Numeric coordinates and their readability, per distinct arrival.
SELECT DISTINCT run_id, page, position, (CASE WHEN latitude IS NULL OR latitude = '' THEN NULL WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') THEN CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS latitude, (CASE WHEN longitude IS NULL OR longitude = '' THEN NULL WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS longitude,
       (latitude IS NULL OR latitude = '' OR regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') OR regexp_full_match(lower(regexp_replace(latitude, '^\s+|\s+$', '', 'g')), 'nan')) AND (longitude IS NULL OR longitude = '' OR regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[iI][nN][fF]') OR regexp_full_match(lower(regexp_replace(longitude, '^\s+|\s+$', '', 'g')), 'nan')) AS coordinates_ok
FROM request_records
