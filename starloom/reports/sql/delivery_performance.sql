-- needs: fact_order, dim_customer
SELECT coalesce(c.customer_state, 'XX') AS customer_state,
    date_trunc('month', purchase_date)::DATE AS purchase_month, count(*) AS order_count,
    count(*) FILTER (delivered_date > estimated_delivery_date) AS late_orders,
    avg(delivery_days) AS mean_days, quantile_cont(delivery_days, 0.5) AS median_days,
    quantile_cont(delivery_days, 0.9) AS p90_days
FROM fact_order LEFT JOIN dim_customer c ON c.natural_key = customer_natural_key
WHERE delivery_days >= 0
GROUP BY ALL
