WITH delivered AS (SELECT DISTINCT * FROM raw_trips)
SELECT ${fact_columns}, month FROM (${valid_trips})
