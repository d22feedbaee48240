-- needs: described_sales
SELECT natural_key, price, freight_value, purchase_date, category_name_en,
    customer_state, seller_state
FROM described_sales
