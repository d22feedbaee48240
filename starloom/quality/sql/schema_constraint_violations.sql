-- needs: reconcile_customers, reconcile_sellers, reconcile_orders, reconcile_order_items
-- needs: reconcile_order_payments, reconcile_order_reviews, reconcile_products
-- needs: dim_customer, dim_seller, dim_product, dim_date, dim_payment, fact_sale_item
WITH tables(table_name, cells) AS (
    SELECT 'reconcile_customers', to_json(t) FROM reconcile_customers t
    UNION ALL SELECT 'reconcile_sellers', to_json(t) FROM reconcile_sellers t
    UNION ALL SELECT 'reconcile_orders', to_json(t) FROM reconcile_orders t
    UNION ALL SELECT 'reconcile_order_items', to_json(t) FROM reconcile_order_items t
    UNION ALL SELECT 'reconcile_order_payments', to_json(t) FROM reconcile_order_payments t
    UNION ALL SELECT 'reconcile_order_reviews', to_json(t) FROM reconcile_order_reviews t
    UNION ALL SELECT 'reconcile_products', to_json(t) FROM reconcile_products t
    UNION ALL SELECT 'dim_customer', to_json(t) FROM dim_customer t
    UNION ALL SELECT 'dim_seller', to_json(t) FROM dim_seller t
    UNION ALL SELECT 'dim_product', to_json(t) FROM dim_product t
    UNION ALL SELECT 'dim_date', to_json(t) FROM dim_date t
    UNION ALL SELECT 'dim_payment', to_json(t) FROM dim_payment t
    UNION ALL SELECT 'fact_sale_item', to_json(t) FROM fact_sale_item t
), constrained AS (
    SELECT table_name, column_name, cells, cells ->> column_name AS cell,
        CASE
            WHEN table_name ^@ 'reconcile' THEN
                if(ends_with(column_name, '_id') AND column_name <> 'order_item_id',
                    'not_null', NULL)
            WHEN column_name = 'natural_key' THEN
                if(table_name IN ('dim_customer', 'dim_seller'), 'one_current', 'unique')
            WHEN column_name = 'valid_to' THEN 'valid_period'
            WHEN column_name IN ('customer_city', 'seller_city', 'category_name_en')
                THEN 'max_length'
            WHEN column_name = 'order_item_id'
                OR table_name = 'dim_payment' AND column_name = 'payment_installments'
                THEN 'small_integer'
        END AS constraint_name
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM tables)
)
SELECT table_name, constraint_name, column_name,
    CASE constraint_name
        WHEN 'not_null' THEN count(*) - count(cell)
        WHEN 'valid_period' THEN count(*) FILTER (cell < (cells ->> 'valid_from'))
        WHEN 'max_length' THEN count(*) FILTER (length(cell) > 255)
        WHEN 'small_integer' THEN count(*) FILTER (try_cast(cell AS SMALLINT) IS NULL)
        ELSE count(*) - count(DISTINCT cell)
    END AS violations,
    count(*) AS checked_rows
FROM constrained
WHERE constraint_name IS NOT NULL
GROUP BY table_name, constraint_name, column_name
