-- needs: fact_sale_item, sale_candidates, dim_date, dim_customer, dim_seller, dim_product
-- needs: dim_payment
WITH members(table_name, surrogate_key, referenced) AS (
    SELECT 'dim_date', surrogate_key, full_date IN (
        SELECT unnest([purchase_date, shipping_limit_date, delivered_date, estimated_delivery_date])
        FROM fact_sale_item)
    FROM dim_date
    UNION ALL SELECT 'dim_customer', surrogate_key,
        natural_key IN (SELECT customer_natural_key FROM fact_sale_item) FROM dim_customer
    UNION ALL SELECT 'dim_seller', surrogate_key,
        natural_key IN (SELECT seller_natural_key FROM fact_sale_item) FROM dim_seller
    UNION ALL SELECT 'dim_product', surrogate_key,
        natural_key IN (SELECT product_natural_key FROM fact_sale_item) FROM dim_product
    UNION ALL SELECT 'dim_payment', surrogate_key, EXISTS (
        FROM fact_sale_item f
        WHERE f.payment_type = d.payment_type AND f.payment_installments = d.payment_installments)
    FROM dim_payment d
)
SELECT table_name, count(*) AS row_count, count(DISTINCT surrogate_key) AS distinct_keys,
    count(*) FILTER (referenced) AS referenced_rows, 0::BIGINT AS quarantined_rows
FROM members
GROUP BY table_name
UNION ALL
SELECT 'fact_sale_item', count(*), count(DISTINCT natural_key), NULL,
    (SELECT count(*) FROM sale_candidates) - count(*)
FROM fact_sale_item
