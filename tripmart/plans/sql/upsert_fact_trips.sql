WITH issues AS (SELECT *, 1 AS issue_no FROM (${facts}) UNION ALL SELECT * FROM (${reissued_facts}))
SELECT * EXCLUDE (month, issue_no) FROM issues QUALIFY issue_no = max(issue_no) OVER (PARTITION BY trip_key)
