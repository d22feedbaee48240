-- needs: reconcile_orders, reconcile_order_items
SELECT order_purchase_timestamp::DATE AS full_date FROM reconcile_orders
UNION SELECT order_delivered_customer_date::DATE FROM reconcile_orders
UNION SELECT order_estimated_delivery_date::DATE FROM reconcile_orders
UNION SELECT shipping_limit_date::DATE FROM reconcile_order_items
