-- Requests that arrived closed and later arrived open again.
WITH arr AS (SELECT DISTINCT run_id, page, position, unique_key, closed_date FROM request_records),
k AS (SELECT (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS key, run_id, page, position, closed_date,
             (closed_date IS NOT NULL AND closed_date <> '') AS closed FROM arr WHERE (CASE WHEN regexp_full_match(regexp_replace(unique_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NOT NULL),
o AS (SELECT *, (run_id * 1000000000000 + page * 1000000 + position) AS o FROM k),
reopen AS (
  SELECT a.key, arg_min(a.run_id, a.o) AS reopened_run_id, min(a.o) AS ro
  FROM o a WHERE NOT a.closed AND EXISTS (SELECT 1 FROM o b WHERE b.key = a.key AND b.closed AND b.o < a.o)
  GROUP BY 1
),
last_closed AS (
  SELECT r.key, arg_max(b.run_id, b.o) AS closed_run_id, arg_max(b.closed_date, b.o) AS closed_date
  FROM reopen r JOIN o b ON b.key = r.key AND b.closed AND b.o < r.ro GROUP BY 1
),
now AS (SELECT key, NOT arg_max(closed, o) AS open_now FROM o GROUP BY 1)
SELECT r.key AS unique_key, l.closed_run_id, r.reopened_run_id, l.closed_date, n.open_now
FROM reopen r JOIN last_closed l USING (key) JOIN now n USING (key)
