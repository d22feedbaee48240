-- needs: described_sales
SELECT category_name_en, payment_type, purchase_year,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    sum(price)::DECIMAL(20, 2) AS revenue, sum(freight_value)::DECIMAL(20, 2) AS freight,
    avg(review_score) AS mean_review
FROM (SELECT * REPLACE (coalesce(payment_type, 'none') AS payment_type) FROM described_sales)
GROUP BY CUBE (category_name_en, payment_type, purchase_year)
