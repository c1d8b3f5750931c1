SELECT * FROM raw_trips WHERE COLUMNS('count|distance|amount|extra|tax|surcharge|fee')::FLOAT >= 0
