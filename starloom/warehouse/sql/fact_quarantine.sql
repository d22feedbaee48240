-- needs: sale_candidates, dim_product, dim_customer, dim_seller
SELECT s.natural_key, product_natural_key, customer_natural_key, seller_natural_key,
    purchase_date, price,
    concat_ws(',',
        if(p.natural_key IS NULL, 'missing_product', NULL),
        if(c.natural_key IS NULL, 'missing_customer', NULL),
        if(v.natural_key IS NULL, 'missing_seller', NULL),
        if(purchase_date IS NULL, 'missing_purchase_date', NULL)) AS quarantine_reason
FROM sale_candidates s
LEFT JOIN dim_product p ON p.natural_key = product_natural_key
LEFT JOIN dim_customer c ON c.natural_key = customer_natural_key
LEFT JOIN dim_seller v ON v.natural_key = seller_natural_key
WHERE quarantine_reason <> ''
