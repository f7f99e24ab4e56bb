-- Requests first fetched open whose closure arrived later.
WITH arr AS (SELECT DISTINCT run_id, page, position, unique_key, closed_date FROM request_records),
k AS (SELECT (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS key, run_id, page, position, closed_date,
             (closed_date IS NOT NULL AND closed_date <> '') AS closed FROM arr WHERE (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NOT NULL),
firsts AS (SELECT key, arg_min(run_id, (run_id * 1000000000000 + page * 1000000 + position)) AS first_run_id, arg_min(closed, (run_id * 1000000000000 + page * 1000000 + position)) AS first_closed FROM k GROUP BY 1),
fc AS (SELECT key, arg_min(run_id, (run_id * 1000000000000 + page * 1000000 + position)) AS closed_run_id, arg_min(closed_date, (run_id * 1000000000000 + page * 1000000 + position)) AS closed_date
       FROM k WHERE closed GROUP BY 1)
SELECT f.key AS unique_key, f.first_run_id, fc.closed_run_id, fc.closed_date, r.run_kind
FROM firsts f JOIN fc USING (key) LEFT JOIN load_runs r ON r.run_id = fc.closed_run_id
WHERE NOT f.first_closed
