-- needs: fact_order
WITH purchases AS (
    SELECT customer_natural_key AS customer, purchase_date,
        date_trunc('month', min(purchase_date) OVER (PARTITION BY customer))::DATE AS cohort_month
    FROM fact_order
    WHERE purchase_date IS NOT NULL AND customer_natural_key <> ''
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INT AS months_since,
    count(DISTINCT customer) AS active_customers, count(*) AS order_count, cohort_size,
    count(DISTINCT customer) / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer) AS cohort_size FROM purchases GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
