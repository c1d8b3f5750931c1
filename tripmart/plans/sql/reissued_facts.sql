WITH delivered AS (SELECT DISTINCT * FROM reissued_trips)
SELECT ${fact_columns}, month, issue_no FROM (${valid_trips})
