-- Landed pages overtaken by a higher page of the same run that landed earlier.
WITH p AS (SELECT run_id, page, min(landed_at) AS landed_at FROM request_pages GROUP BY 1, 2)
SELECT a.run_id, a.page, a.landed_at, count(*) AS overtaken_by
FROM p a JOIN p b ON b.run_id = a.run_id AND b.page > a.page AND b.landed_at < a.landed_at
GROUP BY 1, 2, 3
