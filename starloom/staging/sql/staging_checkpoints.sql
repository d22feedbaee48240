-- needs: staging_phase, csv_file_inspection
SELECT file_name AS source_file, status, rows_staged AS last_row_extracted,
    CASE
        WHEN missing_columns IS NULL THEN 'unknown source: ' || source_name
        WHEN len(header_columns) = 0 THEN 'the file has no header'
        WHEN NOT loadable THEN 'missing columns: ' || array_to_string(missing_columns, ', ')
    END AS error_message
FROM staging_phase JOIN csv_file_inspection USING (file_no, source_name)
WHERE status <> 'SKIPPED'
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY file_no DESC) = 1
