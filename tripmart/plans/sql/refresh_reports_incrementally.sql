WITH reported AS (${upsert_fact_trips}) SELECT * FROM (${report_rows})
