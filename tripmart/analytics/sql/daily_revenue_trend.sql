WITH trips AS (SELECT pickup_datetime::DATE AS pickup_date, total_amount FROM (${facts})),
calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date FROM trips
),
days AS (
    SELECT pickup_date, count(total_amount) AS trips, coalesce(sum(total_amount::DOUBLE), 0) AS revenue
    FROM calendar LEFT JOIN trips USING (pickup_date)
    GROUP BY ALL
)
SELECT
    *,
    avg(revenue) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS mean_7_days,
    sum(revenue) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date) AS month_to_date,
    revenue / nullif(lag(revenue, 7) OVER (ORDER BY pickup_date), 0) AS week_ratio
FROM days
