-- The required values of each record of a completed delivery, in the source's column order.
-- needs: delivery_statuses, csv_records, source_columns
SELECT file_no, record_no, source_name,
    [CASE WHEN cell NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
        THEN cell END
        FOR cell IN [fields[list_position(header_columns, c)] FOR c IN required]] AS cells
FROM delivery_statuses
JOIN source_columns USING (source_name)
JOIN csv_records USING (file_no)
WHERE status = 'COMPLETED' AND record_no > 0
