SELECT * FROM (${land_trip_months}) WHERE month = DATE '2024-01-01'
