-- needs: clean_customers
SELECT min(row_no) AS row_no, * EXCLUDE (row_no, arrived_at) FROM clean_customers GROUP BY ALL
