-- needs: reconcile_orders
SELECT row_no, rule_name, order_id, gap_seconds
FROM (
    SELECT row_no, order_id,
        date_diff('second', order_approved_at, order_purchase_timestamp)
            AS approved_before_purchase,
        date_diff('second', order_delivered_carrier_date, order_approved_at)
            AS shipped_before_approved,
        date_diff('second', order_delivered_customer_date, order_delivered_carrier_date)
            AS delivered_before_shipped,
        date_diff('second', order_delivered_customer_date, order_purchase_timestamp)
            AS delivered_before_purchase
    FROM reconcile_orders
) UNPIVOT (gap_seconds FOR rule_name IN (COLUMNS('_before_')))
WHERE gap_seconds > 0
UNION ALL
SELECT row_no, 'delivered_without_date', order_id, NULL
FROM reconcile_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
