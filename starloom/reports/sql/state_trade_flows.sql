-- needs: described_sales
WITH flows AS (
    SELECT seller_state, customer_state, count(*) AS item_count,
        count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(20, 2) AS revenue,
        sum(freight_value) / nullif(sum(price), 0) AS freight_ratio
    FROM described_sales
    GROUP BY ALL
)
SELECT f.*,
    f.revenue / nullif(sum(f.revenue) OVER (PARTITION BY f.customer_state), 0) AS destination_share,
    (f.revenue - coalesce(back.revenue, 0))::DECIMAL(20, 2) AS net_revenue
FROM flows f
LEFT JOIN flows back
    ON back.seller_state = f.customer_state AND back.customer_state = f.seller_state
