-- needs: product_links, fact_sale_item
WITH products AS (
    SELECT product_natural_key AS product, count(DISTINCT order_id) AS orders
    FROM fact_sale_item
    GROUP BY ALL
)
SELECT product_links.*, a.orders AS orders_a, b.orders AS orders_b,
    pair_orders / a.orders AS confidence_ab, pair_orders / b.orders AS confidence_ba,
    pair_orders * (SELECT count(DISTINCT order_id) FROM fact_sale_item) / (a.orders * b.orders)
        AS lift
FROM product_links
JOIN products a ON a.product = product_a
JOIN products b ON b.product = product_b
WHERE product_a < product_b AND pair_orders >= 2
