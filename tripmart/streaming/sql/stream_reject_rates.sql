WITH delivered AS (SELECT * FROM raw_trips)
SELECT
    file_month, vendorid, count(*) AS row_count, count(*) FILTER (NOT codes_valid) AS bad_code,
    count(*) FILTER (NOT times_valid) AS bad_time, count(*) FILTER (NOT quantities_valid) AS bad_measure,
    count(*) FILTER (NOT (codes_valid AND times_valid AND quantities_valid)) AS rejected,
    rejected / row_count AS reject_rate
FROM (${labelled_trips})
GROUP BY file_month, vendorid
