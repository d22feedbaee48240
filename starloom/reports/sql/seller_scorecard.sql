-- needs: described_sales
WITH seller_orders AS (
    SELECT seller_natural_key, seller_state, order_id, sum(price) AS price,
        any_value(customer_natural_key) AS customer, any_value(review_score) AS score,
        any_value(delivered_date > estimated_delivery_date) AS late
    FROM described_sales
    GROUP BY ALL
), sellers AS (
    SELECT seller_natural_key, seller_state, sum(price)::DECIMAL(20, 2) AS revenue,
        count(*) AS order_count, count(DISTINCT customer) AS customer_count,
        avg(late::INT) AS late_share, avg(score) AS mean_review
    FROM seller_orders
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS revenue_rank,
    sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM sellers
WINDOW ranking AS (ORDER BY revenue DESC, seller_natural_key)
