WITH totals AS (
    SELECT
        pickup_datetime::DATE AS pickup_date, pickup_location_id, origin,
        count(*) AS trips, sum(total_amount::DOUBLE) AS revenue
    FROM (SELECT *, 'stored' AS origin FROM (${facts}) UNION ALL SELECT *, 'batch' FROM (${latest_issue_facts}))
    GROUP BY ALL
)
SELECT * FROM totals AS kept
WHERE origin = 'batch' OR NOT EXISTS (
    SELECT 1 FROM totals AS batch
    WHERE batch.origin = 'batch'
        AND batch.pickup_date = kept.pickup_date AND batch.pickup_location_id = kept.pickup_location_id
)
