-- needs: fact_sale_item
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_natural_key,
        (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
        count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(20, 2) AS revenue
    FROM fact_sale_item
    GROUP BY customer_natural_key
)
