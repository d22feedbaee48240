-- needs: reconcile_customers, reconcile_sellers, reconcile_orders, reconcile_order_items
-- needs: reconcile_order_payments, reconcile_order_reviews, reconcile_products
-- needs: reconcile_product_category_translation, reconcile_geolocation
SELECT job_name, 'SUCCESS' AS status, source_rows, loaded_rows,
    source_rows - loaded_rows AS removed_rows
FROM (
    SELECT 'customers', count(*), (SELECT count(*) FROM reconcile_customers) FROM stg_customers
    UNION ALL SELECT 'sellers', count(*), (SELECT count(*) FROM reconcile_sellers) FROM stg_sellers
    UNION ALL SELECT 'orders', count(*), (SELECT count(*) FROM reconcile_orders) FROM stg_orders
    UNION ALL SELECT 'order_items', count(*), (SELECT count(*) FROM reconcile_order_items)
        FROM stg_order_items
    UNION ALL SELECT 'order_payments', count(*), (SELECT count(*) FROM reconcile_order_payments)
        FROM stg_order_payments
    UNION ALL SELECT 'order_reviews', count(*), (SELECT count(*) FROM reconcile_order_reviews)
        FROM stg_order_reviews
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM reconcile_products)
        FROM stg_products
    UNION ALL SELECT 'product_category_translation', count(*),
        (SELECT count(*) FROM reconcile_product_category_translation)
        FROM stg_product_category_translation
    UNION ALL SELECT 'geolocation', count(*), (SELECT count(*) FROM reconcile_geolocation)
        FROM stg_geolocation
) AS jobs(job_name, source_rows, loaded_rows)
