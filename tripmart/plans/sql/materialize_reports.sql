WITH reported AS (${facts}) SELECT * FROM (${report_rows})
