-- needs: fact_order, dim_customer
SELECT customer_state, date_trunc('month', purchase_date)::DATE AS purchase_month,
    count(*) AS order_count, count(DISTINCT customer_natural_key) AS customers
FROM fact_order JOIN dim_customer c ON c.natural_key = customer_natural_key
WHERE purchase_date IS NOT NULL
GROUP BY CUBE (customer_state, purchase_month)
