WITH measured AS (
    SELECT
        month, unnest(['trip_distance', 'trip_duration', 'total_amount']) AS measure,
        unnest([trip_distance::DOUBLE, trip_duration, total_amount::DOUBLE]) AS value
    FROM (${facts})
),
pairs AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous_month FROM measured GROUP BY month),
sides AS (
    SELECT
        pairs.*, measure, value,
        measured.month = pairs.month AND NOT isnan(value) AS is_newer,
        measured.month <> pairs.month AND NOT isnan(value) AS is_older
    FROM pairs JOIN measured ON measured.month IN (pairs.month, previous_month)
    WHERE previous_month IS NOT NULL
),
shares AS (
    SELECT
        *,
        count(*) FILTER (is_newer) OVER up_to / nullif(count(*) FILTER (is_newer) OVER whole, 0) AS newer_share,
        count(*) FILTER (is_older) OVER up_to / nullif(count(*) FILTER (is_older) OVER whole, 0) AS older_share
    FROM sides
    WINDOW whole AS (PARTITION BY month, measure), up_to AS (PARTITION BY month, measure ORDER BY value)
)
SELECT
    month, measure, previous_month, count(*) FILTER (is_newer) AS value_count,
    max(abs(newer_share - older_share)) AS drift
FROM shares
GROUP BY ALL
