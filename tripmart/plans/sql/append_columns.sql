SELECT ${fact_columns} FROM (${facts}) UNION ALL SELECT ${fact_columns} FROM (${reissued_facts})
