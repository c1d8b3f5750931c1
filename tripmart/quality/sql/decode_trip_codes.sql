WITH delivered AS (SELECT * FROM raw_trips)
SELECT vendorid, ratecodeid, payment_code, vendor, ratecode, payment_type, count(*) AS raw_rows
FROM (${labelled_trips})
GROUP BY ALL
