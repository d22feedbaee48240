-- needs: first_item_rows, fact_order
SELECT purchase_date, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    sum(coalesce(price, 0))::DECIMAL(20, 2) AS revenue,
    sum(coalesce(freight_value, 0))::DECIMAL(20, 2) AS freight
FROM first_item_rows JOIN fact_order USING (order_id)
WHERE purchase_date IS NOT NULL
GROUP BY purchase_date
