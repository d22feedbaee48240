-- Each sale with the attributes of its product, customer and seller.
-- needs: fact_sale_item, dim_product, dim_customer, dim_seller
SELECT f.*, category_name_en, customer_region, customer_state, customer_city,
    seller_region, seller_state, seller_city, year(purchase_date)::INT AS purchase_year,
    date_trunc('month', purchase_date)::DATE AS purchase_month
FROM fact_sale_item f
JOIN dim_product p ON p.natural_key = product_natural_key
JOIN dim_customer c ON c.natural_key = customer_natural_key
JOIN dim_seller s ON s.natural_key = seller_natural_key
