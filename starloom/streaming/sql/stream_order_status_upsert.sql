-- needs: clean_orders
SELECT order_id, row_no, order_status,
    greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date) AS progress_at,
    order_delivered_customer_date,
    count(DISTINCT row_no) OVER (PARTITION BY order_id) AS records_seen
FROM clean_orders
WHERE order_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY progress_at DESC NULLS LAST, row_no DESC) = 1
