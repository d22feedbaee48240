-- needs: first_item_rows, reconcile_order_payments
SELECT order_id, billed, paid,
    (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(20, 2) AS difference,
    CASE
        WHEN paid IS NULL THEN 'no_payment'
        WHEN billed IS NULL THEN 'no_items'
        WHEN difference > 0.01 THEN 'overpaid'
        WHEN difference < -0.01 THEN 'underpaid'
    END AS finding
FROM (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(20, 2) AS billed
    FROM first_item_rows
    GROUP BY order_id
)
FULL JOIN (
    SELECT order_id, sum(coalesce(payment_value, 0))::DECIMAL(20, 2) AS paid
    FROM reconcile_order_payments
    WHERE order_id <> ''
    GROUP BY order_id
) USING (order_id)
WHERE finding IS NOT NULL
