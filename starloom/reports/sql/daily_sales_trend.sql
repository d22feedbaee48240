-- needs: described_sales
WITH calendar AS (
    SELECT customer_region AS region, unnest((
        SELECT generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)
        FROM described_sales))::DATE AS sale_date
    FROM (SELECT DISTINCT customer_region FROM described_sales)
)
SELECT region AS customer_region, sale_date, isodow(sale_date) >= 6 AS is_weekend,
    count(DISTINCT order_id) FILTER (purchase_date = sale_date) AS order_count,
    coalesce(sum(price) FILTER (purchase_date = sale_date), 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(price) FILTER (purchase_date >= sale_date - 6), 0)::DECIMAL(20, 2) AS revenue_7d,
    count(DISTINCT customer_natural_key) AS customers_28d
FROM calendar
LEFT JOIN described_sales s
    ON s.customer_region = region AND purchase_date BETWEEN sale_date - 27 AND sale_date
GROUP BY region, sale_date
