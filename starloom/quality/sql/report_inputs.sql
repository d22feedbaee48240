-- Per load and side, each row's key, required values and broken rules.
-- needs: reconcile_customers, reconcile_sellers, reconcile_products, reconcile_order_payments
-- needs: dim_customer, dim_seller, dim_product, dim_date, dim_payment, referenced_days
-- needs: sale_matches, sale_candidates, orders_with_buyer, fact_order, state_regions
-- inline
SELECT 'dim_customer' AS table_name, 'source' AS side, [customer_unique_id] AS key,
    to_json(struct_pack(customer_unique_id, customer_region, customer_city, customer_state))
        AS required,
    []::STRUCT(check_name TEXT, column_name TEXT, broken BOOLEAN)[] AS rules
FROM reconcile_customers
UNION ALL SELECT 'dim_customer', 'transformed', [natural_key],
    to_json(struct_pack(natural_key, customer_region, customer_city, customer_state)),
    [('domain_violations', 'customer_state', customer_state <> 'XX' AND state IS NULL)]
FROM dim_customer LEFT JOIN state_regions ON state = customer_state
UNION ALL SELECT 'dim_seller', 'source', [seller_id],
    to_json(struct_pack(seller_id, seller_region, seller_city, seller_state)), []
FROM reconcile_sellers
UNION ALL SELECT 'dim_seller', 'transformed', [natural_key],
    to_json(struct_pack(natural_key, seller_region, seller_city, seller_state)),
    [('domain_violations', 'seller_state', seller_state <> 'XX' AND state IS NULL)]
FROM dim_seller LEFT JOIN state_regions ON state = seller_state
UNION ALL SELECT 'dim_product', 'source', [product_id], to_json({natural_key: product_id}), []
FROM reconcile_products
UNION ALL SELECT 'dim_product', 'transformed', [natural_key], to_json(struct_pack(natural_key)), []
FROM dim_product
UNION ALL SELECT 'dim_date', 'source', [full_date::TEXT], to_json(struct_pack(full_date)), []
FROM referenced_days
UNION ALL SELECT 'dim_date', 'transformed', [full_date::TEXT], to_json(struct_pack(full_date)), []
FROM dim_date
UNION ALL SELECT 'dim_payment', 'source', [payment_type, payment_installments::TEXT],
    to_json(struct_pack(payment_type, payment_installments)),
    [('range_violations', 'payment_installments', payment_installments NOT BETWEEN 0 AND 100)]
FROM reconcile_order_payments
UNION ALL SELECT 'dim_payment', 'transformed', [payment_type, payment_installments::TEXT],
    to_json(struct_pack(payment_type, payment_installments)),
    [('range_violations', 'payment_installments', payment_installments NOT BETWEEN 0 AND 100),
     ('domain_violations', 'payment_type',
        payment_type NOT IN ('credit_card', 'debit_card', 'voucher', 'ticket', 'not_defined'))]
FROM dim_payment
UNION ALL SELECT 'fact_sale_item', 'source', [order_id, order_item_id::TEXT],
    to_json(struct_pack(order_id, order_item_id, product_natural_key, customer_natural_key,
        seller_natural_key, purchase_date)), []
FROM sale_matches
UNION ALL SELECT 'fact_sale_item', 'transformed', [natural_key],
    to_json(struct_pack(natural_key, order_id, order_item_id, product_natural_key,
        customer_natural_key, seller_natural_key, purchase_date)),
    [('range_violations', 'price', price < 0),
     ('range_violations', 'freight_value', freight_value < 0),
     ('range_violations', 'item_count', item_count < 1)]
FROM sale_candidates
UNION ALL SELECT 'fact_order', 'source', [order_id],
    to_json(struct_pack(order_id, customer_natural_key, purchase_date)), []
FROM orders_with_buyer
UNION ALL SELECT 'fact_order', 'transformed', [natural_key],
    to_json(struct_pack(natural_key, order_id, customer_natural_key, purchase_date)),
    [('domain_violations', 'payment_type',
        payment_type NOT IN ('credit_card', 'debit_card', 'voucher', 'ticket', 'not_defined')),
     ('range_violations', 'payment_value', payment_value < 0),
     ('range_violations', 'review_score', review_score NOT BETWEEN 0 AND 5),
     ('negative_delivery_days', 'delivery_days', delivery_days < 0)]
FROM fact_order
