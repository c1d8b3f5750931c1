WITH used AS (SELECT * FROM (${facts}) WHERE dropoff_datetime > pickup_datetime),
changes AS (
    SELECT pickup_datetime AS instant, 1 AS change FROM used
    UNION ALL SELECT dropoff_datetime, -1 FROM used
    UNION ALL SELECT unnest(range(pickup_datetime::DATE::TIMESTAMP, dropoff_datetime, INTERVAL 1 DAY)), 0 FROM used
),
levels AS (SELECT instant, sum(sum(change)) OVER (ORDER BY instant)::BIGINT AS under_way FROM changes GROUP BY instant)
SELECT instant::DATE AS trip_date, under_way AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1
