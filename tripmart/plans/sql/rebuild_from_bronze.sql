WITH bronze AS (
    SELECT * FROM raw_trips WHERE file_month NOT IN (SELECT file_month FROM reissued_trips)
    UNION ALL
    SELECT * EXCLUDE (issue_no) FROM reissued_trips QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
),
landed AS (
    SELECT file_month AS month, sum(copies)::BIGINT AS bronze_rows, count(*) AS deduplicated_rows
    FROM (SELECT *, count(*) AS copies FROM bronze GROUP BY ALL)
    GROUP BY file_month
),
gold AS (SELECT month, count(*) AS facts, sum(total_amount) AS revenue FROM (${rerun_reissued_months}) GROUP BY month),
warehouse AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS month, count(*) AS kept FROM (${upsert_by_key}) GROUP BY ALL
)
SELECT
    landed.*, ifnull(facts, 0) AS silver_rows, silver_rows AS gold_rows, ifnull(revenue, 0) AS gold_revenue,
    ifnull(kept, 0) AS warehouse_rows, facts IS NULL AS emptied
FROM landed LEFT JOIN gold USING (month) LEFT JOIN warehouse USING (month)
