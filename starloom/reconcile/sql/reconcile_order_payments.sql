-- needs: clean_order_payments
SELECT min(row_no) AS row_no, * EXCLUDE (row_no, arrived_at) FROM clean_order_payments GROUP BY ALL
