-- Every ordered pair of different products and the number of orders that hold both.
-- needs: fact_sale_item
WITH baskets AS (SELECT DISTINCT order_id, product_natural_key AS product FROM fact_sale_item)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders
FROM baskets a JOIN baskets b USING (order_id)
WHERE a.product <> b.product
GROUP BY ALL
