SELECT * REPLACE (if(payment_type NOT BETWEEN 1 AND 6, 5, payment_type) AS payment_type) FROM raw_trips
