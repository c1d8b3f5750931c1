SELECT
    grouping(month, vendor, ratecode, payment_type)::INTEGER AS level, month, vendor, ratecode, payment_type,
    count(*) AS trips, count(DISTINCT trip_key) AS distinct_keys, sum(total_amount::DOUBLE) AS revenue,
    sum(tip_amount::DOUBLE) AS tips
FROM (${facts})
GROUP BY CUBE (month, vendor, ratecode, payment_type)
HAVING count(*) > 0
