SELECT * FROM (${backfill_loose_typed_months}) UNION ALL SELECT * FROM (${facts})
