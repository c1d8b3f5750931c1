SELECT payment_type, count(*) AS count FROM (${facts}) GROUP BY ALL
