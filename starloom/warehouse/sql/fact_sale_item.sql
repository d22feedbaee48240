-- needs: sale_candidates, mean_review_scores, dim_product, dim_customer, dim_seller
SELECT natural_key, order_id, order_item_id, order_status, item_count, price, freight_value,
    review_score, product_natural_key, customer_natural_key, seller_natural_key,
    payment_type, payment_installments,
    purchase_date, shipping_limit_date, delivered_date, estimated_delivery_date
FROM sale_candidates
LEFT JOIN mean_review_scores USING (order_id)
WHERE purchase_date IS NOT NULL
    AND product_natural_key IN (SELECT natural_key FROM dim_product)
    AND customer_natural_key IN (SELECT natural_key FROM dim_customer)
    AND seller_natural_key IN (SELECT natural_key FROM dim_seller)
