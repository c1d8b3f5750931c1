SELECT
    (SELECT coalesce(max(trip_id), 0) FROM source_trips) + row_number() OVER (ORDER BY file_path, line_no) AS trip_id,
    ${trip_columns}
FROM (${parsed_trip_lines})
