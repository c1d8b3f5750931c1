SELECT * REPLACE (CASE WHEN row_number() OVER (ORDER BY month) <= 3 THEN 1 ELSE 2 END AS loaded_in_run)
FROM (${load_pending_months})
