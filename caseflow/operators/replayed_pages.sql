-- Pages landed more than once.
SELECT 'records' AS source, run_id, page, max(n) AS copies
FROM (SELECT run_id, page, position, count(*) AS n FROM request_records GROUP BY 1, 2, 3)
GROUP BY 1, 2, 3 HAVING max(n) >= 2
UNION ALL
SELECT 'pages', run_id, page, count(*) FROM request_pages GROUP BY 1, 2, 3 HAVING count(*) >= 2
