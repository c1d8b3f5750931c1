SELECT
    file_path, contains(file_path, 'yellow') AS accepted, count(*) AS line_count,
    count(parsed.line_no) AS loaded_rows, count(parsed.line_no) - count(total_amount) AS rows_without_total,
    coalesce(sum(total_amount::DOUBLE), 0) AS revenue
FROM trip_csv_lines LEFT JOIN (${parsed_trip_lines}) AS parsed USING (file_path, line_no)
GROUP BY file_path
