-- needs: translated_products
SELECT * EXCLUDE (row_no, arrived_at)
FROM translated_products
QUALIFY row_number() OVER (PARTITION BY natural_key ORDER BY row_no) = 1
