-- needs: clean_orders
SELECT min(row_no) AS row_no, * EXCLUDE (row_no, arrived_at) FROM clean_orders GROUP BY ALL
