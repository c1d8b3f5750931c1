WITH shared AS (SELECT * EXCLUDE (month) FROM (${facts}) QUALIFY count(*) OVER (PARTITION BY trip_key) > 1),
variety AS (SELECT trip_key, count(DISTINCT [COLUMNS(* EXCLUDE (trip_key))]) AS "\0" FROM shared GROUP BY trip_key),
differences AS (
    SELECT trip_key, coalesce(string_agg(name, ',' ORDER BY name) FILTER (different > 1), '') AS differing_columns
    FROM variety UNPIVOT (different FOR name IN (COLUMNS(* EXCLUDE (trip_key))))
    GROUP BY trip_key
)
SELECT trip_key, count(*) AS fact_rows, count(DISTINCT shared) AS versions, differing_columns
FROM shared JOIN differences USING (trip_key)
GROUP BY trip_key, differing_columns
