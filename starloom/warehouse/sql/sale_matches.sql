-- Every item with each of its order rows, buyer rows and primary payments.
-- needs: reconcile_order_items, reconcile_orders, keyed_customers, reconcile_order_payments
SELECT [i.row_no, o.row_no, c.row_no, p.row_no] AS precedence,
    i.order_id || '-' || order_item_id AS natural_key, i.order_id, order_item_id, order_status,
    1 AS item_count,
    coalesce(price, 0)::DECIMAL(10, 2) AS price,
    coalesce(freight_value, 0)::DECIMAL(10, 2) AS freight_value,
    product_id AS product_natural_key, c.natural_key AS customer_natural_key,
    seller_id AS seller_natural_key, customer_zip_code_prefix,
    coalesce(payment_type, 'not_defined') AS wanted_type,
    coalesce(payment_installments, 0) AS wanted_installments,
    order_purchase_timestamp::DATE AS purchase_date,
    shipping_limit_date::DATE AS shipping_limit_date,
    order_delivered_customer_date::DATE AS delivered_date,
    order_estimated_delivery_date::DATE AS estimated_delivery_date
FROM reconcile_order_items i
JOIN reconcile_orders o ON o.order_id = i.order_id AND o.order_id <> ''
JOIN keyed_customers c ON c.customer_id = o.customer_id AND o.customer_id <> ''
LEFT JOIN reconcile_order_payments p ON p.order_id = i.order_id AND payment_sequential = 1
