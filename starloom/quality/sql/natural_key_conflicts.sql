-- needs: keyed_customers, keyed_sellers, reconcile_products
WITH members(entity, natural_key, row_no, variant) AS (
    SELECT 'customer', natural_key, row_no, [customer_city, customer_state] FROM keyed_customers
    UNION ALL SELECT 'seller', natural_key, row_no, [seller_city, seller_state] FROM keyed_sellers
    UNION ALL SELECT 'product', product_id, row_no, [product_category_name,
        [product_weight_g, product_length_cm, product_height_cm, product_width_cm]::TEXT]
    FROM reconcile_products
)
SELECT entity, natural_key, count(*) AS source_rows, count(DISTINCT variant) AS variants,
    min(row_no) AS kept_row_no, count(*) FILTER (variant <> kept) AS overruled_rows
FROM (
    SELECT *, first(variant) OVER (PARTITION BY entity, natural_key ORDER BY row_no) AS kept
    FROM members
    WHERE natural_key <> ''
)
GROUP BY entity, natural_key
HAVING variants >= 2
