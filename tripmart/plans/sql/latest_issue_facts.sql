SELECT * EXCLUDE (issue_no)
FROM (${reissued_facts}) AS fact
WHERE issue_no = (SELECT max(issue_no) FROM reissued_trips WHERE file_month = fact.month)
