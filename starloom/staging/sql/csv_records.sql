-- The fields of every delivered record. The header is record 0.
WITH files AS (
    SELECT file_no,
        regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '([^"\r\n]|"[^"]*")+')
            AS lines
    FROM csv_files
), records AS (
    SELECT file_no, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM files
)
SELECT file_no, record_no,
    [if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
FROM records
