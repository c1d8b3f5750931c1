SELECT * FROM (${facts}) ORDER BY pickup_datetime
