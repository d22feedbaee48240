-- needs: fact_order
SELECT
    CASE
        WHEN delivered_date IS NULL THEN 'undelivered'
        WHEN estimated_delivery_date IS NULL THEN 'no_estimate'
        WHEN delay < 0 THEN 'early'
        WHEN delay = 0 THEN 'on_day'
        WHEN delay BETWEEN 1 AND 3 THEN 'late_1_3'
        WHEN delay BETWEEN 4 AND 7 THEN 'late_4_7'
        ELSE 'late_8_plus'
    END AS delay_band,
    count(*) AS order_count, count(*) FILTER (reviewed) AS reviewed_orders,
    avg(review_score) FILTER (reviewed) AS mean_score,
    avg((review_score <= 2)::INT) FILTER (reviewed) AS low_share
FROM (
    SELECT *, delivered_date - estimated_delivery_date AS delay,
        review_score BETWEEN 1 AND 5 AS reviewed
    FROM fact_order
)
GROUP BY ALL
