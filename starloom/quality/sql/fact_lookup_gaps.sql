-- needs: sale_candidates, dim_product, dim_customer, dim_seller, dim_date
WITH hits AS (
    SELECT price,
        product_natural_key IN (SELECT natural_key FROM dim_product) AS product,
        customer_natural_key IN (SELECT natural_key FROM dim_customer) AS customer,
        seller_natural_key IN (SELECT natural_key FROM dim_seller) AS seller,
        payment_type IS NOT NULL AS payment,
        purchase_date IN (SELECT full_date FROM dim_date) AS purchase_date,
        shipping_limit_date IN (SELECT full_date FROM dim_date) AS shipping_limit_date,
        delivered_date IN (SELECT full_date FROM dim_date) AS delivered_date,
        estimated_delivery_date IN (SELECT full_date FROM dim_date) AS estimated_delivery_date
    FROM sale_candidates
)
SELECT lookup_name, lookup_name IN ('product', 'customer', 'seller', 'purchase_date') AS mandatory,
    count(*) AS checked_rows, count(*) FILTER (hit IS NOT TRUE) AS missing_rows,
    coalesce(sum(price) FILTER (hit IS NOT TRUE), 0)::DECIMAL(20, 2) AS missing_price,
    CASE WHEN missing_rows = 0 THEN 'OK' WHEN mandatory THEN 'BLOCK' ELSE 'WARN' END AS verdict
FROM hits UNPIVOT INCLUDE NULLS (hit FOR lookup_name IN (COLUMNS(* EXCLUDE (price))))
GROUP BY lookup_name
