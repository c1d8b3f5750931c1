WITH issues AS (
    SELECT
        file_month AS month, issue_no, lag(issue_no, 1, 1) OVER (PARTITION BY file_month ORDER BY issue_no) AS earlier
    FROM reissued_trips
    GROUP BY file_month, issue_no
),
bags AS (
    SELECT month, issue_no, trip_key, list_sort(list(row(${fact_columns}))) AS bag
    FROM (SELECT *, 1 AS issue_no FROM (${facts}) UNION ALL SELECT * FROM (${reissued_facts}))
    GROUP BY month, issue_no, trip_key
),
old_side AS (
    SELECT issues.month, issues.issue_no, trip_key, bag AS old_bag
    FROM issues JOIN bags ON bags.month = issues.month AND bags.issue_no = earlier
),
new_side AS (SELECT month, issue_no, trip_key, bag AS new_bag FROM bags WHERE issue_no > 1)
SELECT
    month, issue_no, trip_key,
    CASE WHEN old_bag IS NULL THEN 'added' WHEN new_bag IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(len(old_bag), 0) AS old_rows, coalesce(len(new_bag), 0) AS new_rows
FROM old_side FULL JOIN new_side USING (month, issue_no, trip_key)
WHERE old_bag IS DISTINCT FROM new_bag
