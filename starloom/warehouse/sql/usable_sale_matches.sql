-- needs: sale_matches
SELECT *
FROM sale_matches
WHERE order_item_id IS NOT NULL
    AND product_natural_key IS DISTINCT FROM ''
    AND customer_natural_key IS DISTINCT FROM ''
    AND seller_natural_key IS DISTINCT FROM ''
