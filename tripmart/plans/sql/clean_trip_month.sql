SELECT * EXCLUDE (month) FROM (${facts}) WHERE month = DATE '2024-01-01'
