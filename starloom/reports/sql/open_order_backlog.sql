-- needs: fact_order
WITH live AS (
    SELECT *
    FROM fact_order
    WHERE purchase_date IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
        AND coalesce(delivery_days, 0) >= 0
), calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
        AS backlog_date
    FROM live
)
SELECT backlog_date,
    count(*) FILTER (purchase_date = backlog_date) AS opened_orders,
    count(*) FILTER (delivered_date = backlog_date) AS closed_orders,
    count(*) FILTER (is_open) AS open_orders,
    count(*) FILTER (is_open AND estimated_delivery_date < backlog_date) AS overdue_orders
FROM (
    SELECT *, coalesce(delivered_date > backlog_date, true) AS is_open
    FROM calendar JOIN live ON purchase_date <= backlog_date
)
GROUP BY backlog_date
