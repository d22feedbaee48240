-- needs: keyed_customers, keyed_sellers, reconcile_products, reconcile_order_payments
-- needs: reconcile_product_category_translation, referenced_days
WITH inputs(table_name, key, incomplete) AS (
    SELECT 'dim_customer', natural_key, 'unknown' IN (customer_region, customer_city)
    FROM keyed_customers
    UNION ALL SELECT 'dim_seller', natural_key, 'unknown' IN (seller_region, seller_city)
    FROM keyed_sellers
    UNION ALL SELECT 'dim_product', product_id,
        coalesce(product_category_name_english, '') IN ('', 'unknown')
        OR product_weight_g + product_length_cm + product_height_cm + product_width_cm IS NULL
    FROM reconcile_products
    LEFT JOIN reconcile_product_category_translation USING (product_category_name)
    UNION ALL SELECT 'dim_payment', payment_type || greatest(payment_installments, 0),
        payment_type = 'not_defined' OR coalesce(payment_installments, -1) < 0
    FROM reconcile_order_payments
    UNION ALL SELECT 'dim_date', full_date::VARCHAR, false FROM referenced_days
)
SELECT table_name, count(*) AS input_rows, count(*) - count(key) AS null_keys,
    count(*) FILTER (key = '') AS blank_keys, count(*) FILTER (incomplete) AS incomplete_rows,
    count(nullif(key, '')) - count(DISTINCT nullif(key, '')) AS duplicates_removed,
    count(DISTINCT nullif(key, '')) AS output_rows
FROM inputs
GROUP BY table_name
