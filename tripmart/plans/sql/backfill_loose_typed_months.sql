WITH loose AS (SELECT DISTINCT * FROM early_trips), delivered AS (${typed_early_trips})
SELECT ${fact_columns}, month FROM (${valid_trips})
