-- needs: clean_order_items, reconcile_orders, sale_matches, usable_sale_matches, sale_candidates
-- needs: fact_sale_item
WITH judged AS (
    SELECT price,
        CASE
            WHEN row_number() OVER copies > 1 THEN 'repeat'
            WHEN (nullif(order_id, '') IN (SELECT order_id FROM reconcile_orders)) IS NOT TRUE
                THEN 'no_order'
            WHEN row_no NOT IN (SELECT precedence[1] FROM sale_matches) THEN 'no_customer'
            WHEN row_no NOT IN (SELECT precedence[1] FROM usable_sale_matches) THEN 'bad_key'
            WHEN row_no NOT IN (SELECT precedence[1] FROM sale_candidates) THEN 'duplicate_key'
            WHEN order_id || '-' || order_item_id NOT IN (SELECT natural_key FROM fact_sale_item)
                THEN 'quarantined'
            ELSE 'loaded'
        END AS outcome
    FROM clean_order_items
    WINDOW copies AS (
        PARTITION BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
            freight_value
        ORDER BY row_no)
)
SELECT outcome, count(judged.outcome) AS row_count,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS price_total
FROM unnest(
    ['repeat', 'no_order', 'no_customer', 'bad_key', 'duplicate_key', 'quarantined', 'loaded']
) AS outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
