-- needs: orders_with_buyer, reconcile_order_payments, mean_review_scores
SELECT order_id AS natural_key, o.* EXCLUDE (row_no),
    (delivered_date - purchase_date)::INT AS delivery_days,
    paid::DECIMAL(20, 2) AS payment_value, coalesce(primary_type, 'not_defined') AS payment_type,
    review_score
FROM orders_with_buyer o
LEFT JOIN (
    SELECT order_id, sum(payment_value) AS paid,
        arg_min(payment_type, row_no) FILTER (payment_sequential = 1) AS primary_type
    FROM reconcile_order_payments
    GROUP BY order_id
) USING (order_id)
LEFT JOIN mean_review_scores USING (order_id)
WHERE order_id <> ''
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
