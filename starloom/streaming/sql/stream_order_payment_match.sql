-- needs: clean_orders, clean_order_payments
WITH purchases AS (
    SELECT DISTINCT order_id, order_purchase_timestamp AS purchased_at
    FROM clean_orders
    WHERE order_id <> '' AND purchased_at IS NOT NULL
), timely AS (
    SELECT order_id, purchased_at, payment_sequential, payment_type, payment_installments,
        payment_value, min(arrived_at) AS arrived_at
    FROM purchases JOIN clean_order_payments p USING (order_id)
    WHERE p.arrived_at BETWEEN purchased_at AND purchased_at + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT order_id, purchased_at, count(arrived_at) AS payment_count,
    coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid, min(arrived_at) AS first_payment_at,
    count(arrived_at) = 0 AS unpaid
FROM purchases LEFT JOIN timely USING (order_id, purchased_at)
GROUP BY order_id, purchased_at
