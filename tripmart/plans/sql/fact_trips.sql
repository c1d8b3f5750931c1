SELECT ${fact_columns} FROM (${facts})
