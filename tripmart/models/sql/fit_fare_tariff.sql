-- Least squares by successive simple regressions: first on distance, then on what distance leaves of the duration.
WITH used AS (
    SELECT month, fare_amount::DOUBLE AS fare, trip_distance::DOUBLE AS miles, trip_duration AS duration
    FROM (${facts})
    WHERE ratecode = 'Standard rate' AND isfinite(fare_amount)
        AND trip_distance > 0 AND trip_distance <= 100 AND trip_duration > 0 AND trip_duration <= 180
),
residuals AS (
    SELECT *, duration - regr_intercept(duration, miles) OVER w - regr_slope(duration, miles) OVER w * miles AS delay
    FROM used
    WINDOW w AS (PARTITION BY month)
),
timed AS (
    SELECT
        *, CASE WHEN max(abs(delay)) OVER w BETWEEN 1e-6 AND 1e6 THEN regr_slope(fare, delay) OVER w END AS per_minute,
        fare - per_minute * duration AS rest
    FROM residuals
    WINDOW w AS (PARTITION BY month)
),
fitted AS (
    SELECT *, regr_intercept(rest, miles) OVER w AS base_fare, regr_slope(rest, miles) OVER w AS per_mile
    FROM timed
    WINDOW w AS (PARTITION BY month)
)
SELECT
    month, count(*) AS trips, min(base_fare) AS base_fare, min(per_mile) AS per_mile, min(per_minute) AS per_minute,
    sqrt(avg(pow(rest - base_fare - per_mile * miles, 2))) AS rmse
FROM fitted
GROUP BY month
