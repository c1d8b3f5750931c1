SELECT file_month AS month, ${trip_columns}
FROM (SELECT *, 1 AS issue_no FROM raw_trips UNION ALL BY NAME SELECT * FROM reissued_trips)
QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
