-- needs: csv_records, source_columns
WITH headers AS (
    SELECT f.file_no, source_name, required, coalesce(fields, []) AS header_columns
    FROM csv_files f
    LEFT JOIN source_columns USING (source_name)
    LEFT JOIN csv_records r ON r.file_no = f.file_no AND record_no = 0
), compared AS (
    SELECT file_no, source_name, header_columns,
        list_sort([c FOR c IN required IF NOT list_contains(header_columns, c)]) AS missing_columns,
        CASE WHEN required IS NOT NULL THEN
            list_sort(list_distinct([c FOR c IN header_columns IF NOT list_contains(required, c)]))
        END AS extra_columns,
        coalesce(list_has_all(header_columns, required), false) AS loadable
    FROM headers
)
SELECT compared.*, CASE WHEN loadable THEN records END AS record_count
FROM compared
LEFT JOIN (SELECT file_no, max(record_no) AS records FROM csv_records GROUP BY file_no)
    USING (file_no)
