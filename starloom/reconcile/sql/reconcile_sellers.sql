-- needs: clean_sellers
SELECT min(row_no) AS row_no, * EXCLUDE (row_no, arrived_at) FROM clean_sellers GROUP BY ALL
