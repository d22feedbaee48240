-- needs: reconcile_orders, keyed_customers
SELECT o.row_no, order_id, c.natural_key AS customer_natural_key, order_status,
    order_purchase_timestamp::DATE AS purchase_date,
    order_delivered_customer_date::DATE AS delivered_date,
    order_estimated_delivery_date::DATE AS estimated_delivery_date
FROM reconcile_orders o
LEFT JOIN keyed_customers c ON c.customer_id = nullif(o.customer_id, '')
QUALIFY row_number() OVER (PARTITION BY o.row_no ORDER BY c.row_no) = 1
