SELECT * FROM raw_trips WHERE vendorid BETWEEN 1 AND 2 AND ratecodeid BETWEEN 1 AND 6
