-- Each sale with its dimensions' attributes, in export order. Empty text doesn't survive CSV.
-- needs: fact_sale_item, dim_date, dim_product, dim_customer, dim_seller
SELECT row_number() OVER (ORDER BY purchase_date, order_id, order_item_id) AS record_no,
    f.* REPLACE (nullif(order_status, '') AS order_status),
    year AS purchase_year, quarter AS purchase_quarter, week_of_year AS purchase_week,
    is_weekend AS purchase_is_weekend, category_name_en, product_weight_g,
    customer_region, customer_state, nullif(customer_city, '') AS customer_city,
    seller_region, seller_state, nullif(seller_city, '') AS seller_city
FROM fact_sale_item f
JOIN dim_date ON full_date = purchase_date
JOIN dim_product p ON p.natural_key = product_natural_key
JOIN dim_customer c ON c.natural_key = customer_natural_key
JOIN dim_seller s ON s.natural_key = seller_natural_key
