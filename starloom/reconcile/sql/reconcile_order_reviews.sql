-- needs: clean_order_reviews
SELECT min(row_no) AS row_no, * EXCLUDE (row_no, arrived_at) FROM clean_order_reviews GROUP BY ALL
