-- needs: csv_file_inspection
SELECT file_no, f.source_name, file_name, header_columns,
    CASE
        WHEN bool_or(loadable) OVER earlier THEN 'SKIPPED'
        WHEN loadable THEN 'COMPLETED'
        ELSE 'FAILED'
    END AS status
FROM csv_files f JOIN csv_file_inspection USING (file_no)
WINDOW earlier AS (
    PARTITION BY file_name ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
