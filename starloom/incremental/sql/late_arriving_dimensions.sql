-- needs: clean_order_items, clean_products, staged_addresses
WITH needs(entity, natural_key, row_no, arrived_at) AS (
    SELECT 'product', product_id, row_no, arrived_at FROM clean_order_items
    UNION SELECT 'seller', seller_id, row_no, arrived_at FROM clean_order_items
), listings(entity, natural_key, listed_at) AS (
    SELECT 'product', product_id, min(arrived_at) FROM clean_products GROUP BY ALL
    UNION ALL SELECT party, natural_key, min(arrived_at) FROM staged_addresses GROUP BY ALL
)
SELECT entity, natural_key, min(arrived_at) AS first_needed_at, listed_at,
    count(*) FILTER (listed_at IS NULL OR arrived_at < listed_at) AS waiting_rows,
    (listed_at::DATE - first_needed_at::DATE)::INT AS wait_days
FROM needs LEFT JOIN listings USING (entity, natural_key)
WHERE natural_key <> ''
GROUP BY entity, natural_key, listed_at
HAVING listed_at IS NULL OR listed_at > first_needed_at
