SELECT
    month, 1 AS loaded_in_run, count(trip_key) AS trips, count(DISTINCT trip_key) AS distinct_keys,
    coalesce(sum(total_amount::DOUBLE), 0) AS revenue
FROM (SELECT DISTINCT file_month AS month FROM raw_trips) LEFT JOIN (${facts}) USING (month)
GROUP BY month
