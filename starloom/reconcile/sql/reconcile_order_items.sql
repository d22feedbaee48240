-- needs: clean_order_items
SELECT min(row_no) AS row_no, * EXCLUDE (row_no, arrived_at) FROM clean_order_items GROUP BY ALL
