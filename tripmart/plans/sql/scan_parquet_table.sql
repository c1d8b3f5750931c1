SELECT * FROM source_trips
