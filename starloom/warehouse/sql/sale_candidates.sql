-- needs: usable_sale_matches, dim_payment
SELECT m.*, d.payment_type, d.payment_installments
FROM usable_sale_matches m
LEFT JOIN dim_payment d
    ON d.payment_type = wanted_type AND d.payment_installments = wanted_installments
QUALIFY row_number() OVER (PARTITION BY natural_key ORDER BY precedence) = 1
