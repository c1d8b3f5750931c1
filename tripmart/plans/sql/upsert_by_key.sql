SELECT * FROM (${delete_matching_keys}) UNION ALL SELECT * FROM (${latest_issue_facts})
