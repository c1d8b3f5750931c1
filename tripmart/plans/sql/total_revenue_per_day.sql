SELECT dayname(pickup_datetime + INTERVAL 7 HOURS) AS day, round_even(sum(total_amount::DOUBLE), 2) AS total_revenue
FROM (${facts})
GROUP BY ALL
