SELECT ${time_range} AS time_range, count(*) AS count FROM (${facts}) WHERE tip_amount > 0 GROUP BY ALL
