-- needs: fact_sale_item
SELECT date_trunc('week', day)::DATE AS week_start, week(day)::INT AS week_of_year,
    count(*) FILTER (role = 'purchase_date') AS purchased_items,
    count(*) FILTER (role = 'shipping_limit_date') AS due_items,
    count(*) FILTER (role = 'estimated_delivery_date') AS promised_items,
    count(*) FILTER (role = 'delivered_date') AS delivered_items,
    count(*) FILTER (role = 'purchase_date' AND isodow(day) >= 6) AS weekend_purchases
FROM fact_sale_item UNPIVOT (day FOR role IN (COLUMNS('_date$')))
GROUP BY ALL
