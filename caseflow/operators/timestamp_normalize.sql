-- Both date texts in the stored form, per distinct arrival.
SELECT DISTINCT run_id, page, position, (CASE WHEN created_date IS NULL OR created_date = '' THEN NULL
      WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           AND try_strptime(substr(created_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      THEN substr(created_date, 1, 19) || CASE WHEN regexp_matches(substr(created_date, 21), '[1-9]') THEN '.' || rpad(substr(created_date, 21), 6, '0') ELSE '' END || '+00:00'
      ELSE created_date END) AS created_date, (CASE WHEN closed_date IS NULL OR closed_date = '' THEN NULL
      WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           AND try_strptime(substr(closed_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      THEN substr(closed_date, 1, 19) || CASE WHEN regexp_matches(substr(closed_date, 21), '[1-9]') THEN '.' || rpad(substr(closed_date, 21), 6, '0') ELSE '' END || '+00:00'
      ELSE closed_date END) AS closed_date
FROM request_records
