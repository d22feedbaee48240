-- needs: clean_products
SELECT min(row_no) AS row_no, * EXCLUDE (row_no, arrived_at) FROM clean_products GROUP BY ALL
