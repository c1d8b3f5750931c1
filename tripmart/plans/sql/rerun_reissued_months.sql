SELECT * FROM (${facts}) WHERE month NOT IN (SELECT file_month FROM reissued_trips)
UNION ALL
SELECT * FROM (${latest_issue_facts})
