WITH well_formed AS (
    SELECT release_id, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM zone_csv_files
    WHERE regexp_full_match(
        csv_text || chr(10), '(((("([^"]|"")*"|[^",\r\n]*),){3}("([^"]|"")*"|[^",\r\n]*))?\r?\n)*'
    )
),
split AS (
    SELECT
        release_id, record_no,
        [
            nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM (SELECT release_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record FROM well_formed)
),
accepted AS (
    SELECT release_id FROM split GROUP BY release_id
    HAVING bool_and(CASE
        WHEN record_no = 1 THEN fields IS NOT DISTINCT FROM ['LocationID', 'Borough', 'Zone', 'service_zone']
        ELSE fields[1] IS NULL OR regexp_full_match(fields[1], '\+?\d+') AND TRY_CAST(fields[1] AS INTEGER) IS NOT NULL
    END)
)
SELECT
    release_id, TRY_CAST(fields[1] AS INTEGER) AS locationid, fields[2] AS borough, fields[3] AS zone,
    fields[4] AS service_zone
FROM split JOIN accepted USING (release_id)
WHERE record_no > 1
