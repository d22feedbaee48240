-- needs: reconcile_customers, reconcile_sellers, reconcile_orders, reconcile_order_items
-- needs: reconcile_order_payments, reconcile_order_reviews, reconcile_products
-- needs: reconcile_product_category_translation, reconcile_geolocation
WITH links(child_table, child_column, parent_table, cell, found) AS (
    SELECT 'orders', 'customer_id', 'customers', customer_id,
        customer_id IN (SELECT customer_id FROM reconcile_customers) FROM reconcile_orders
    UNION ALL SELECT 'order_items', 'order_id', 'orders', order_id,
        order_id IN (SELECT order_id FROM reconcile_orders) FROM reconcile_order_items
    UNION ALL SELECT 'order_items', 'product_id', 'products', product_id,
        product_id IN (SELECT product_id FROM reconcile_products) FROM reconcile_order_items
    UNION ALL SELECT 'order_items', 'seller_id', 'sellers', seller_id,
        seller_id IN (SELECT seller_id FROM reconcile_sellers) FROM reconcile_order_items
    UNION ALL SELECT 'order_payments', 'order_id', 'orders', order_id,
        order_id IN (SELECT order_id FROM reconcile_orders) FROM reconcile_order_payments
    UNION ALL SELECT 'order_reviews', 'order_id', 'orders', order_id,
        order_id IN (SELECT order_id FROM reconcile_orders) FROM reconcile_order_reviews
    UNION ALL SELECT 'products', 'product_category_name', 'product_category_translation',
        product_category_name, product_category_name IN (
            SELECT product_category_name FROM reconcile_product_category_translation)
        FROM reconcile_products
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', 'geolocation',
        customer_zip_code_prefix, customer_zip_code_prefix IN (
            SELECT geolocation_zip_code_prefix FROM reconcile_geolocation)
        FROM reconcile_customers
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', 'geolocation',
        seller_zip_code_prefix, seller_zip_code_prefix IN (
            SELECT geolocation_zip_code_prefix FROM reconcile_geolocation)
        FROM reconcile_sellers
)
SELECT child_table, child_column, parent_table, count(*) AS child_rows,
    count(*) FILTER (filled IS NOT TRUE) AS empty_rows,
    count(*) FILTER (filled AND found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT cell) FILTER (filled AND found IS NOT TRUE) AS orphan_values
FROM (SELECT *, regexp_replace(cell, '${padding}', '', 'g') <> '' AS filled FROM links)
GROUP BY ALL
