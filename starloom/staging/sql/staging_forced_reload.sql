-- needs: csv_file_inspection
SELECT file_name, arg_max(f.source_name, file_no) AS source_name, max(file_no) AS file_no,
    count(*) AS good_deliveries, arg_max(record_count, file_no) AS rows_staged,
    (sum(record_count) - arg_max(record_count, file_no))::BIGINT AS rows_replaced
FROM csv_files f JOIN csv_file_inspection USING (file_no)
WHERE loadable
GROUP BY file_name
