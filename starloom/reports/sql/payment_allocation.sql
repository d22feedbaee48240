-- needs: fact_sale_item, fact_order
WITH weighted AS (
    SELECT f.natural_key, order_id, order_item_id, price, payment_value AS order_paid,
        if(max(price) OVER (PARTITION BY order_id) > 0, (greatest(price, 0) * 100)::HUGEINT, 1)
            AS weight
    FROM fact_sale_item f JOIN fact_order USING (order_id)
), shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS weights,
        sign(order_paid)
            * ((2 * abs(order_paid * 100)::HUGEINT * weight + weights) // (2 * weights))
            AS cents
    FROM weighted
)
SELECT natural_key, order_id, price, order_paid,
    (cents::BIGINT * 0.01 + if(
        order_item_id = min(order_item_id) OVER whole_order,
        order_paid - sum(cents) OVER whole_order::BIGINT * 0.01,
        0))::DECIMAL(20, 2) AS allocated_payment
FROM shares
WINDOW whole_order AS (PARTITION BY order_id)
