SELECT * EXCLUDE (month) FROM (${latest_issue_facts})
