-- Key text to an integer key per distinct arrival.
WITH a AS (SELECT DISTINCT run_id, page, position, unique_key FROM request_records),
t AS (SELECT *, regexp_replace(unique_key, '^\s+|\s+$', '', 'g') AS s FROM a)
SELECT run_id, page, position, unique_key AS key_text,
       CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN try_cast(s AS BIGINT) END AS unique_key,
       (CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN try_cast(s AS BIGINT) END) IS NOT NULL AS usable
FROM t
