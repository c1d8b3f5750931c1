SELECT * FROM (${facts}) WHERE trip_key NOT IN (SELECT trip_key FROM (${latest_issue_facts}))
